"""Live extraction of tracker entities as a Spark Python data source.

``spark.read.format("tracker_pages")`` plans one input partition per
(repository, entity); each partition pages through its listing on an executor,
so extraction scales with the number of repositories and nothing passes
through the driver.  The HTTP transport is injected by import path, which lets
the same reader run against recorded pages.

Stop rules per (repository, entity): read pages of 100 from page 1 and stop after a
page with fewer than 100 records (an empty page included).  Pages are handed on as
they arrive.  A failed request ends the listing with one row that has no record but
the ``error``; ``complete_listings`` then leaves the whole listing out, so a failure
never looks like an empty one and other listings go on.

Options: ``repos`` (comma-separated ``org/name``), ``entities`` (default all
four), ``transport`` (``module:factory`` returning a callable
``(repo, entity, page, per_page) -> (status, body_text)``), ``transport_arg``
(a string handed to the factory: for the HTTP transport the API base url),
``token`` (sent by the HTTP transport; Spark hides options of this name in logs),
``run_id``, ``pause_seconds`` (pause after each full page, default 0.5) and
``max_pages`` (no limit unless given; a listing cut by it is marked ``truncated``).
"""

from __future__ import annotations

import http.client
import importlib
import itertools
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from issueflow.sources.api_pages import PAGE_CAPS, PAGE_SIZE

# Listing paths per entity; issues and milestones also list closed items.
ENTITY_QUERY = {
    "labels": "labels?",
    "milestones": "milestones?state=all&",
    "issues": "issues?state=all&",
    "comments": "issues/comments?",
}

SCHEMA = ("run_id bigint, repo string, entity string, page int, position int, record_id string, "
          "record_json string, truncated boolean, error string")


class RecordedTransport:
    """Serves pages recorded as files ``<root>/<org>__<name>/<entity>/<page>.json``.

    A page that was not recorded answers an empty listing, as a live listing
    does past its last page, so reading ends there; a ``<page>.status`` file
    next to a page sets a status other than 200.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, repo: str, entity: str, page: int, per_page: int) -> tuple[int, str]:
        base = os.path.join(self.root, repo.replace("/", "__"), entity, str(page))
        if not os.path.exists(base + ".json"):
            return 200, "[]"
        status = 200
        if os.path.exists(base + ".status"):
            with open(base + ".status") as fh:
                status = int(fh.read().strip())
        with open(base + ".json", encoding="utf-8") as fh:
            return status, fh.read()


class HttpTransport:
    """Fetches listing pages over HTTPS with a 30 second timeout."""

    def __init__(self, base_url: str, token: str = ""):
        if not base_url:
            raise ValueError("the HTTP transport needs the API base url as transport_arg")
        self.base_url = base_url.rstrip("/")
        self.token = token

    def __call__(self, repo: str, entity: str, page: int, per_page: int) -> tuple[int, str]:
        url = f"{self.base_url}/repos/{repo}/{ENTITY_QUERY[entity]}per_page={per_page}&page={page}"
        headers = {"Accept": "application/json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=30) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def recorded_transport(root: str, token: str = "") -> RecordedTransport:
    return RecordedTransport(root)


def http_transport(base_url: str, token: str = "") -> HttpTransport:
    return HttpTransport(base_url, token)


def _load_factory(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class EntityPartition(InputPartition):
    def __init__(self, repo: str, entity: str):
        super().__init__((repo, entity))
        self.repo = repo
        self.entity = entity


def extract_entity(fetch, repo: str, entity: str, run_id: int, pause: float, max_pages: int | None = None) -> Iterator[tuple]:
    """Page through one listing and yield its rows; the last row of a failed listing holds the error."""
    for page in itertools.count(1):
        try:
            status, body = fetch(repo, entity, page, PAGE_SIZE)
            records, error = (json.loads(body), None) if status == 200 else (None, f"HTTP status {status}")
        except (OSError, ValueError, http.client.HTTPException) as err:  # no connection, a timeout, or no JSON
            records, error = None, f"{type(err).__name__}: {err}"
        if records is None:
            yield run_id, repo, entity, page, None, None, None, False, error
            return
        cut = len(records) == PAGE_SIZE and page == max_pages
        for position, record in enumerate(records):
            rid = record.get("id") if isinstance(record, dict) else None
            yield (run_id, repo, entity, page, position, None if rid is None else str(rid),
                   json.dumps(record, ensure_ascii=False, separators=(",", ":")), cut, None)
        if cut or len(records) < PAGE_SIZE:
            return
        if pause:
            time.sleep(pause)


def complete_listings(pages: DataFrame) -> DataFrame:
    """The records of all listings read without an error, each marked if its listing was cut.

    ``pages`` must be stored first: reading the source twice would send every request twice.
    """
    listing = ["run_id", "repo", "entity"]
    ends = pages.groupBy(*listing).agg(F.count("error").alias("errors"), F.bool_or("truncated").alias("truncated"))
    return (pages.drop("truncated", "error").join(ends.where("errors = 0").drop("errors"), listing)
            .select(*listing, "page", "position", "record_id", "record_json", "truncated"))


class TrackerPagesReader(DataSourceReader):
    def __init__(self, options):
        self.repos = [r.strip() for r in options.get("repos", "").split(",") if r.strip()]
        entities = options.get("entities", ",".join(PAGE_CAPS))
        self.entities = [e.strip() for e in entities.split(",") if e.strip()]
        self.transport = options.get("transport", "issueflow.sources.paged_api:http_transport")
        self.transport_arg = options.get("transport_arg", "")
        self.run_id = int(options.get("run_id", "0"))
        self.pause = float(options.get("pause_seconds", "0.5"))
        self.token = options.get("token", "")
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None

    def partitions(self):
        return [EntityPartition(repo, entity) for repo in self.repos for entity in self.entities]

    def read(self, partition: EntityPartition) -> Iterator[tuple]:
        fetch = _load_factory(self.transport)(self.transport_arg, self.token)
        yield from extract_entity(fetch, partition.repo, partition.entity, self.run_id, self.pause, self.max_pages)


class TrackerPagesDataSource(DataSource):
    """``tracker_pages``: records of repositories' issue-tracker listings."""

    @classmethod
    def name(cls) -> str:
        return "tracker_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> TrackerPagesReader:
        return TrackerPagesReader(self.options)


def register(spark) -> None:
    """Register the ``tracker_pages`` format with a session (and ship this package to the workers)."""
    from issueflow.session import ship_package

    ship_package(spark)
    spark.dataSource.register(TrackerPagesDataSource)
