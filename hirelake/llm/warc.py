"""Web pages as WARC archives with an index.

``write_archives`` writes each page as a gzip member of its own, so that it can
be read alone, and an index table with file, offset, length, URL and digest of
every record. A payload that was stored before is not stored again; the page
becomes a revisit record that refers to the first one.

``read_records`` takes any selection of index rows. It sorts them by place,
joins ranges that lie close together, and reads each joined range at once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.files import new_file, open_storage
from hirelake.session import ensure_checkpoint_dir

# Payloads below this many bytes are stored every time.
MIN_SHARED = 100
FILE_BYTES = 1 << 30
# Ranges at most this far apart are read as one, up to so many bytes in all.
GAP, RANGE = 64 << 10, 8 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_END = b"\r\n\r\n"


def _record_id(page: object) -> str:
    return f"<urn:x-page:{'' if page is None else quote(str(page), safe='')}>"


def record(page: object, url: str | None, payload: bytes, digest: str, first: object, date: str) -> bytes:
    """One WARC record. With ``first`` (the page that holds the same payload) it
    is a revisit, which keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page)}"]
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        # Characters that a header line cannot hold are percent-encoded.
        lines.append("WARC-Target-URI: " + re.sub(r"[^\x21-\x7e]", lambda m: quote(m[0]), url))
    if first is not None:
        lines += [f"WARC-Refers-To: {_record_id(first)}", f"WARC-Profile: {_REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _HEAD_END + block + _HEAD_END


def parse(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record; names in lower case."""

    def headers(lines: bytes) -> dict[str, str]:
        pairs = (line.partition(": ") for line in lines.decode().split("\r\n")[1:])
        return {name.lower(): value for name, _, value in pairs}

    head, _, rest = content.partition(_HEAD_END)
    own = headers(head)
    http, _, payload = rest[: int(own["content-length"])].partition(_HEAD_END)
    return own, headers(http), payload


def _first_pages(pages: DataFrame, min_shared: int) -> DataFrame:
    """(page, digest, first): the pages whose payload an earlier page holds."""
    rows = pages.filter(F.octet_length("payload") >= min_shared).select("page", "digest").distinct()
    first = rows.groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return rows.join(first.drop("n"), "digest").filter(~F.col("page").eqNullSafe(F.col("first")))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_shared: int = MIN_SHARED, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every row to ``folder``/archives and the index to
    ``folder``/index; returns the index: (id, url, digest, file, offset, length).

    The payload is the HTML in UTF-8, empty for NULL. Of pages with equal payloads
    of at least ``min_shared`` bytes the one with the smallest id is stored;
    repeated rows of that id are all stored. Files of failed tasks are not in the
    index. ``date`` is the capture time written to the records.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    archives = f"{folder}/archives"
    storage, path = open_storage(archives)
    storage.create_dir(path, recursive=True)
    rows = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    again = _first_pages(rows, min_shared).toDF("_digest", "_page", "first")
    rows = rows.join(again, F.col("page").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, _ = open_storage(archives)
        names = [id_col, url_col, "digest", "file", "offset", "length"]
        rows = (r for b in batches for r in b.astype(object).where(b.notna(), None).itertuples(index=False))
        number = 0
        for row in rows:
            name, offset, index = new_file(archives, number, ".warc.gz"), 0, []
            with storage.open_output_stream(open_storage(name)[1], compression=None) as out:
                while row is not None:
                    page, url, payload, digest, first = row
                    squeeze = zlib.compressobj(6, wbits=31)
                    member = squeeze.compress(record(page, url, payload, digest, first, date)) + squeeze.flush()
                    out.write(member)
                    index.append((page, url, digest, name, offset, len(member)))
                    offset += len(member)
                    row = next(rows, None) if offset < FILE_BYTES else None
            # A file is complete before its index rows are handed on.
            yield pd.DataFrame(index, columns=names, dtype=object)
            number += 1

    kind = pages.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` string, `{url_col}` string, digest string, file string, offset long, length long"
    # Ids travel as text: pandas has no whole numbers with NULLs among them.
    rows = rows.select(F.col("page").cast("string"), "url", "payload", "digest", F.col("first").cast("string"))
    index = rows.mapInPandas(run, schema).withColumn(id_col, F.col(id_col).cast(kind))
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Groups of places (file, offset, length), sorted, that are read at once."""
    group: list[tuple[str, int, int]] = []
    for place in places:
        if group:
            file, start, _ = group[0]
            end = group[-1][1] + group[-1][2]
            if place[0] != file or place[1] - end > GAP or place[1] + place[2] - start > RANGE:
                yield group
                group = []
        group.append(place)
    if group:
        yield group


def read_records(selected: DataFrame) -> DataFrame:
    """The records at the given index rows: (record_id, record_type, refers_to,
    url, payload_digest, payload_bytes, payload).

    ``record_id`` and ``refers_to`` are page ids as text (NULL where there is none).
    Digest and size are those of the full payload, also for a revisit, whose own
    ``payload`` is NULL. The digest of a response is computed from what was read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256
        from urllib.parse import unquote

        def page(value: str | None) -> str | None:
            return unquote(value[len("<urn:x-page:") : -1]) or None if value else None

        for batch in batches:
            for group in _ranges(list(batch.itertuples(index=False, name=None))):
                storage, path = open_storage(group[0][0])
                start = group[0][1]
                with storage.open_input_file(path) as f:
                    content = f.read_at(group[-1][1] + group[-1][2] - start, start)
                rows = []
                for _, offset, length in group:
                    own, http, payload = parse(zlib.decompress(content[offset - start :][:length], wbits=31))
                    kind = own["warc-type"]
                    stored = kind == "response"
                    digest = sha256(payload).hexdigest() if stored else own["warc-payload-digest"].removeprefix("sha256:")
                    rows.append((
                        page(own["warc-record-id"]), kind, page(own.get("warc-refers-to")), own.get("warc-target-uri"),
                        digest, len(payload) if stored else int(http["content-length"]), payload if stored else None,
                    ))
                yield pd.DataFrame(rows, columns=names)

    names = ["record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]
    places = selected.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInPandas(
        run, "record_id string, record_type string, refers_to string, url string, payload_digest string, "
        "payload_bytes long, payload binary",
    )
