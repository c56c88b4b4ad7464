"""Streamed ingestion: restarts lose nothing and count nothing twice."""

from __future__ import annotations

import tempfile

from fixtures import golden_docs
from hirelake.operators import postings
from hirelake.streaming import ingest


def test_stream_matches_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    docs = golden_docs(spark)
    # Documents land in two files; the repeat of id 101 arrives in the second.
    docs.filter("seq <= 4").coalesce(1).write.parquet(f"{landing}/part1")
    ingest.start_posting_ingest(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    docs.filter("seq > 4").coalesce(1).write.parquet(f"{landing}/part2")
    # A restart on the same checkpoint picks up only the new file.
    ingest.start_posting_ingest(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    ingest.start_posting_ingest(spark, f"{landing}/*", out, ckpt).awaitTermination()

    got = sorted(tuple(r) for r in ingest.ingested_vacancies(spark, out).collect())
    first = postings.first_copies(docs)
    expected = sorted(tuple(r) for r in first.select(*postings.parsed_columns()).collect())
    assert got == expected
    daily = {str(r["publish_date"]): r["postings"] for r in ingest.current_snapshot(spark, out, "daily_trend").collect()}
    assert daily == {"2025-09-01": 2, "2025-09-02": 2, "2025-09-03": 1}
    skills = {r["skill_name"]: r["postings"] for r in ingest.current_snapshot(spark, out, "skill_demand").collect()}
    assert skills["sql"] == 2 and skills["python"] == 2 and "rust" not in skills
