"""Erasing people from all that is stored: their accounts in landed records, and mentions of their names in texts."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.functions import id_text
from issueflow.operators.versions import VersionedTable
from issueflow.session import ship_package

NOBODY = "@ghost"
# Characters and numbers can be written in other ways in JSON, so lines that do so are always looked at.
OTHER_SPELLING = r"\\u|[0-9][eE][+-]?[0-9]"
LOG_TEXTS = ("title", "body", "reasoning", "evidence")


def _any_of(names: Collection[str]) -> str:
    """A pattern, for Java and Python alike, that finds any of the names as they stand."""
    return "|".join(re.sub(r"([^\w\s])", r"\\\1", name) for name in sorted(names)) or r"[^\s\S]"


def _is_person(record: dict, ids: Collection[int]) -> bool:
    return "login" in record and type(record.get("id")) in (int, float) and record["id"] in ids


def person_names(lines: DataFrame, ids: Collection[int]) -> list[str]:
    """All logins under which the people with these ids appear in valid lines (``raw_json``), however deep."""
    ship_package(lines.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: set[str] = set()

            def note(record: dict, names: set[str] = names) -> dict:
                if _is_person(record, ids) and isinstance(record["login"], str):
                    names.add(record["login"])
                return record

            for line in batch.column(0).to_pylist():
                json.loads(line, object_hook=note, strict=False)
            yield pa.RecordBatch.from_arrays([pa.array(sorted(names), pa.string())], names=["name"])

    likely = lines.where(F.col("raw_json").rlike("|".join([*map(str, ids), OTHER_SPELLING])))
    return [row["name"] for row in likely.select("raw_json").mapInArrow(found, "name string").where("name <> ''").distinct().collect()]


def erased_line(line: str, ids: Collection[int], mention: re.Pattern) -> str:
    """The line with null for each person object and ``@ghost`` for each mention; the same text if it has neither."""
    changed = False

    def cleaned(value: object) -> object:
        nonlocal changed
        if isinstance(value, list):
            return [cleaned(item) for item in value]
        if not isinstance(value, str):
            return value
        text, times = mention.subn(NOBODY, value)
        changed = changed or times > 0
        return text

    def without_people(record: dict) -> dict | None:
        nonlocal changed
        if _is_person(record, ids):
            changed = True
            return None
        return {key: cleaned(value) for key, value in record.items()}

    record = json.loads(line, object_hook=without_people, strict=False)
    if not changed:
        return line
    text = json.dumps(record, ensure_ascii=False, separators=(",", ":"))
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def erased_lines(lines: DataFrame, ids: Collection[int], names: Collection[str]) -> DataFrame:
    """``lines`` (valid, with ``raw_json``) without these people; only lines that may name them leave the JVM."""
    ship_package(lines.sparkSession)
    mention = re.compile(rf"(?<![\w-])@(?:{_any_of(names)})(?![\w-])", re.I)
    at = lines.columns.index("raw_json")

    def erase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([erased_line(line, ids, mention) for line in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, "raw_json", texts)

    likely = F.col("raw_json").rlike("(?iu)" + "|".join([*map(str, ids), OTHER_SPELLING, "@(?:" + _any_of(names) + ")"]))
    return lines.where(~likely).union(lines.where(likely).mapInArrow(erase, lines.schema))


def without_mentions(text: Column | str, names: Collection[str]) -> Column:
    """A text column with ``@ghost`` for each mention of a name."""
    return F.regexp_replace(text, rf"(?iu)(?<![\p{{L}}\p{{N}}_-])@(?:{_any_of(names)})(?![\p{{L}}\p{{N}}_-])", NOBODY)


def erase_people(bronze: VersionedTable, rejects: VersionedTable, severity_log: VersionedTable, ids: Collection[int]) -> DataFrame:
    """Replace the stored tables by copies without the people with these ids, and return the new bronze rows.

    Rejected lines can't be parsed, so those that contain one of the names go.  Readers see a table's new version once it
    is complete.  Bronze comes last: as long as it isn't replaced, a run that was stopped can find all names again.
    Earlier versions are no longer read; the owner of the storage has to remove their folders.
    """
    names = person_names(bronze.current(), ids)
    rejects.write(rejects.current().where(~F.col("raw_json").rlike("(?iu)" + _any_of(names))))
    log = severity_log.current()
    severity_log.write(log.withColumns({name: without_mentions(name, names) for name in LOG_TEXTS}))
    return bronze.write(erased_lines(bronze.current(), ids, names))


def erased_records(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the author, title and body that their records still have."""
    doc = F.parse_json("raw_json")
    return bronze.select("entity", "record_id", "ingestion_timestamp", "source_file", "raw_json", id_text(doc, "$.user.id").alias("user_id"),
                         id_text(doc, "$.title").alias("title"), id_text(doc, "$.body").alias("body"))
