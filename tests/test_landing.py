"""Landing in chunks, with the job ended after any of them."""

import os

import pytest

from wikistow.plans import jobs
from wikistow.sources import fs
from wikistow.streaming.landing import LANDED, ResponseStore, land_responses


class Killed(Exception):
    """Stands for the end of the process."""


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_response_lands_once_however_often_the_job_ends(spark, data_dir, tmp_path, monkeypatch, name):
    folder = os.path.join(data_dir, name)
    paths = {s: f"{folder}/{s}_responses.parquet" for s in ("listing", "revision")}
    want = []
    for source, clock in (("listing", "received_at"), ("revision", "fetched_at")):
        table = spark.read.parquet(paths[source]).withColumnRenamed(clock, "responded_at")
        rows = {r.response_id: r.asDict() | {"source": source} for r in table.collect()}
        want += [tuple(r.get(c) for c in LANDED.fieldNames()) for r in rows.values()]
    store, write, stops = ResponseStore(spark, f"{tmp_path}/store", chunk_rows=-(-len(want) // 5)), fs.write_text, [0]

    def write_or_die(session, path, text):
        """Dies before every second commit, when the chunk's rows are written already."""
        stops[0] += 1
        if stops[0] % 2:
            raise Killed(path)
        write(session, path, text)

    monkeypatch.setattr(fs, "write_text", write_or_die)
    seen, runs = 0, 0
    while True:
        runs += 1
        try:
            got = land_responses(store, paths, f"{tmp_path}/checkpoint")
            break
        except Exception as stopped:
            assert "Killed" in str(stopped)
            landed = store.read().count()
            assert landed >= seen and landed == store.read().select("source", "response_id").distinct().count()
            seen = landed
    assert runs > 3
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_rows_that_land_again_in_a_later_batch(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    table = spark.read.parquet(f"{folder}/listing_responses.parquet")
    store = ResponseStore(spark, f"{tmp_path}/store")
    store.land("listing", table.where("response_id % 3 > 0"), 0)
    store.land("listing", table, 1)
    store.land("listing", table, 1)
    assert store.read().count() == table.select("response_id").distinct().count()
    assert jobs.response_landing(spark, folder).where("source = 'listing'").exceptAll(store.read()).count() == 0
