"""Paged CRM REST API as a Spark data source.

The API returns pages of ``limit`` records for ``start`` offsets, with ``more_items_in_collection``
and ``next_start`` in ``additional_data.pagination`` and no total. A scan is split into
independent streams (one per tenant, saved filter and status), and each stream into ``readers``
input partitions: reader i of k fetches the pages at offsets (i + j*k) * limit until a page comes
back empty, null or last. So k tasks page through one stream in parallel without knowing its size.

Python runs only the HTTP (or file) paging; each record leaves the task as its JSON text, and
the typed record is built on the JVM with ``from_json`` against the entity's declared schema.
Because offsets can shift while a scan runs, a record can arrive twice; the snapshot job's
newest-version pick absorbs that.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sys
import urllib.parse
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sluice.session import work_root

# Ship this module's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 500
RECORD_SCHEMA = (
    "stream string, tenant string, slice string, pull_status string, fetched_at timestamp_ntz, page_start bigint, "
    "page_pos int, record string"
)
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


class PageError(RuntimeError):
    """The API answered with an error instead of a page."""


def http_page(endpoint: str, params: dict, timeout: float = 60.0) -> dict:
    """GET one page. The token travels in the query string and is never logged."""
    url = f"{endpoint}?{urllib.parse.urlencode(params)}"
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        body = json.loads(resp.read().decode("utf-8"))
    if body.get("success") is False:
        raise PageError(body.get("error") or "request failed")
    return body


def file_page(root: str, stream: str, start: int) -> dict | None:
    """Recorded page ``<root>/stream=<stream>/start=<start>/*`` (one JSON document), or None."""
    files = sorted(glob.glob(os.path.join(root, f"stream={stream}", f"start={start}", "part-*")))
    for path in files:
        with open(path, encoding="utf-8") as fh:
            text = fh.read().strip()
        if text:
            return json.loads(text)
    return None


class _Slot(InputPartition):
    def __init__(self, stream: dict, reader: int, readers: int):
        self.stream = stream
        self.reader = reader
        self.readers = readers


class CrmPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.streams = json.loads(options["streams"])
        self.readers = int(options.get("readers", "1"))
        self.limit = int(options.get("limit", str(PAGE_SIZE)))

    def partitions(self):
        return [_Slot(s, i, self.readers) for s in self.streams for i in range(self.readers)]

    def _page(self, stream: dict, start: int):
        if self.options.get("transport", "http") == "files":
            return file_page(self.options["root"], stream["name"], start)
        params = {"start": start, "limit": self.limit, "api_token": self.options["api_token"]}
        for k in ("filter_id", "status"):
            if stream.get(k) is not None:
                params[k] = stream[k]
        return http_page(self.options["endpoint"], params)

    def read(self, partition: _Slot):
        stream = partition.stream
        if "fetched_at" in self.options:
            fetched = dt.datetime.fromisoformat(self.options["fetched_at"])
        else:  # fetch time in UTC wall-clock time, like every other timestamp_ntz column
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        # A single reader follows the server's offsets. Several readers take turns with ranges of
        # ``limit`` offsets, each following the server inside its own ranges.
        block, start = partition.reader, partition.reader * self.limit
        while True:
            page = self._page(stream, start)
            if page is not None and page.get("data") is None:
                # A null page ends the whole stream: leave a marker so that records other readers
                # fetched from later pages are dropped too.
                yield (stream["name"], stream.get("tenant"), stream.get("slice"), stream.get("status"), fetched, start,
                       -1, None)
                return
            data = None if page is None else page.get("data")
            if not data:  # past the last page
                return
            end = (block + 1) * self.limit
            for pos, record in enumerate(data):
                if partition.readers > 1 and start + pos >= end:
                    break
                yield (stream["name"], stream.get("tenant"), stream.get("slice"), stream.get("status"), fetched, start,
                       pos, json.dumps(record))
            paging = (page.get("additional_data") or {}).get("pagination") or {}
            if not paging.get("more_items_in_collection"):
                return
            following = paging.get("next_start")
            start = start + self.limit if following is None or following <= start else following
            if partition.readers > 1 and start >= end:
                block += partition.readers
                start = block * self.limit


class CrmPagesDataSource(DataSource):
    """``spark.read.format("crm_pages")``: options ``streams`` (JSON list of {name, tenant, slice,
    status, filter_id}), ``readers`` per stream, ``limit``, and either ``endpoint`` + ``api_token``
    or ``transport=files`` + ``root`` for recorded pages."""

    @classmethod
    def name(cls):
        return "crm_pages"

    def schema(self):
        return RECORD_SCHEMA

    def reader(self, schema):
        return CrmPagesReader(self.options)


# Deal pulls come in two statuses; the other entities have one pull per saved filter.
DEAL_STATUSES = ("deleted", "all_not_deleted")


def entity_streams(entity: str, filters: dict) -> list[dict]:
    """Page streams for one entity: ``filters`` maps (tenant, slice) to the saved filter id used
    for that slice (None for an unfiltered pull). Deals get one stream per status."""
    statuses = DEAL_STATUSES if entity == "deals" else (None,)
    streams = []
    for (tenant, slice_), filter_id in sorted(filters.items()):
        for status in statuses:
            name = "_".join(x for x in (entity, tenant, slice_, status) if x)
            streams.append({"name": name, "tenant": tenant, "slice": slice_, "status": status, "filter_id": filter_id})
    return streams


def rest_paged_scan(spark: SparkSession, record_schema: str, streams: list[dict], readers: int = 4,
                    **options) -> DataFrame:
    """Scan paged records into rows: the page envelope plus the record's fields parsed with the
    declared ``record_schema`` (nested reference values keep their JSON text)."""
    spark.dataSource.register(CrmPagesDataSource)
    opts = {"streams": json.dumps(streams), "readers": str(readers), **{k: str(v) for k, v in options.items()}}
    # Page the API once: the fetched pages are checkpointed before the end-of-stream cut reads them
    # twice, so no page is requested again (and offsets cannot shift between two fetches).
    work_root(spark)
    raw = spark.read.format("crm_pages").options(**opts).load().checkpoint(eager=True)
    ends = raw.filter(F.col("record").isNull()).groupBy("stream").agg(F.min("page_start").alias("end"))
    # At most one end per stream: sent to the records, which stay as dealt to the readers.
    raw = raw.filter(F.col("record").isNotNull()).join(F.broadcast(ends), "stream", "left").filter(
        F.col("end").isNull() | (F.col("page_start") < F.col("end")))
    parsed = F.from_json("record", record_schema, {"timestampNTZFormat": TIMESTAMP_TEXT, "mode": "PERMISSIVE"})
    return raw.select("tenant", "slice", "pull_status", "fetched_at", "page_start", "page_pos", parsed.alias("r")).select(
        "tenant", "slice", "pull_status", "fetched_at", "page_start", "page_pos", "r.*")


def _walk(outline: pd.DataFrame) -> pd.DataFrame:
    """The pages of one scan from offset 0 along their links, or none if the way ends at a page with null data."""
    pages = {row.start: row for row in outline.itertuples()}
    way, start = [], 0
    while start in pages:
        page = pages[start]
        if page.broken:
            return outline[["scan_id", "start"]].head(0)
        way.append(start)
        start = page.following if page.following > start else None
    return pd.DataFrame({"scan_id": outline["scan_id"].iloc[0], "start": way}, columns=["scan_id", "start"])


def recorded_records(pages: DataFrame, record_schema: str) -> DataFrame:
    """The records of recorded API responses, as ``rest_paged_scan`` gives them, and their ``scan_id``.

    ``pages`` has one row per request: scan_id, start, tenant, slice, pull_status, fetched_at and the
    JSON ``body``. Only responses on a scan's way from offset 0 along ``next_start`` count. A scan that
    comes to a response with null ``data`` broke off: its pages don't show the whole list, so none of
    its records are used. Repeated responses give repeated records; the order of rows doesn't matter.
    """
    paging = "$.additional_data.pagination"
    more = F.get_json_object("body", f"{paging}.more_items_in_collection") == "true"
    following = F.when(more, F.get_json_object("body", f"{paging}.next_start").try_cast("bigint"))
    # A scan asks for one page after the other, so its outline of two numbers a page stays small however long it runs.
    outline = pages.select("scan_id", "start", F.coalesce(following, F.lit(-1)).alias("following"), F.get_json_object("body", "$.data").isNull().alias("broken"))
    reached = outline.groupBy("scan_id").applyInPandas(_walk, "scan_id long, start long")
    whole = pages.join(reached, ["scan_id", "start"], "left_semi")
    # Records keep their JSON text until each is parsed on its own, so that nested values stay raw.
    records = whole.select("scan_id", "tenant", "slice", "pull_status", "fetched_at", F.col("start").alias("page_start"),
                           F.posexplode(F.from_json("body", "data array<string>")["data"]).alias("page_pos", "record"))
    parsed = F.from_json("record", record_schema, {"timestampNTZFormat": TIMESTAMP_TEXT, "mode": "PERMISSIVE"})
    envelope = ["scan_id", "tenant", "slice", "pull_status", "fetched_at", "page_start", "page_pos"]
    return records.select(*envelope, parsed.alias("r")).select(*envelope, "r.*")
