"""Reading landed JSON lines: classification, parsing and typed field access.

A landed line is *skipped* when, after trimming white space, it is empty or one
of the null tokens; it is *valid* when the whole line is one JSON object; every
other line is *malformed*.  Documents are parsed into Spark's ``VARIANT`` type,
which keeps integers above 2^53 exact and lets paths be read with strict types:
a value of the wrong JSON type fails the job instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_SKIPPED = "skipped"
LINE_VALID = "valid"
LINE_MALFORMED = "malformed"

# Whole-line tokens that a loader treats as "no record" (besides an empty line): NULL and \N.
NULL_TOKENS = ["NULL", "\\N"]

# White space trimmed around a line before it is classified.
WHITE_SPACE = " \t\n\r\f\u000b"

def is_object_text(raw: Column) -> Column:
    """The trimmed text starts with "{" and ends with "}" (string tests, no regex).

    Spark's parser accepts a complete document followed by trailing text, so a
    parsed line counts as one object only when its closing brace ends the text.
    """
    trimmed = F.btrim(raw, F.lit(WHITE_SPACE))
    return trimmed.startswith("{") & trimmed.endswith("}")


def parse_document(raw: Column | str) -> Column:
    """The line parsed as a VARIANT when it is exactly one JSON document, else null.

    Spark's parser stops after one complete document and ignores what follows.  So
    the line is parsed as the first element of an array whose second is a hash of
    the line: two records run together or trailing text are a syntax error, and a
    line that closes the array itself can't know the hash that has to follow.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    seal = F.xxhash64(raw)
    parsed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(parsed, "$[1]", "long") == seal, F.variant_get(parsed, "$[0]", "variant"))


def line_class(raw: Column | str, doc: Column) -> Column:
    """``skipped``, ``valid`` or ``malformed`` for a landed line and its parsed document."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    trimmed = F.btrim(raw, F.lit(WHITE_SPACE))
    skipped = raw.isNull() | (trimmed == "") | trimmed.isin(NULL_TOKENS)
    return (
        F.when(skipped, F.lit(LINE_SKIPPED))
        .when(doc.isNotNull() & is_object_text(raw), F.lit(LINE_VALID))
        .otherwise(F.lit(LINE_MALFORMED))
    )


# The JSON types that hold each Spark type; instants are text, and ids whole numbers of any length.
WHOLE_NUMBER = r"^(BIGINT|DECIMAL\(\d+,0\))$"
JSON_KINDS = {"string": "^STRING$", "timestamp": "^STRING$", "boolean": "^BOOLEAN$", "bigint": WHOLE_NUMBER, "id": WHOLE_NUMBER}


def json_field(doc: Column, path: str, spark_type: str) -> Column:
    """A strictly typed value at a JSON path; missing key or JSON null gives null, another JSON type an error.

    The type ``id`` is a whole number read as exact decimal text.
    """
    kind = F.schema_of_variant(F.variant_get(doc, path, "variant"))
    wrong = kind.isNotNull() & (kind != "VOID") & ~kind.rlike(JSON_KINDS[spark_type])
    message = F.concat(F.lit(f"{path} should hold a {spark_type}, not a "), kind)
    spark_type = "string" if spark_type == "id" else spark_type
    return F.when(wrong, F.raise_error(message).cast(spark_type)).otherwise(F.variant_get(doc, path, spark_type))


def id_text(doc: Column, path: str = "$.id") -> Column:
    """An id at a JSON path as text (every digit kept, even above 2^53), of whatever JSON type it is."""
    return F.variant_get(doc, path, "string")
