"""Catalog tables, the live archive, histories and the master table, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from article_lake.operators import lifecycle
from article_lake.plans import archive, ingest_jobs, maintenance, messages
from article_lake.schemas import ARCHIVE, HOT_LOG, INGESTED
from article_lake.sources import catalog, sinks
from article_lake.sources.live_archive import LiveArchive
from tests.helpers import spark_rows


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def article(key, published=day(1), category="sports", **other):
    row = dict.fromkeys(ARCHIVE.fieldNames()) | {"key": key, "published": published, "category": category} | other
    return tuple(row[c] for c in ARCHIVE.fieldNames())


def test_catalog_appends_by_column_name(spark, scratch):
    name = f"articles_{uuid.uuid4().hex}"
    old = spark.createDataFrame([article("a", category=""), article("b", None, None)], ARCHIVE)
    with pytest.raises(sinks.MissingTable):
        catalog.append_to_catalog(old, name)
    catalog.create_catalog_archive(old, name, os.path.join(scratch, "table"))
    new = spark.createDataFrame([article("c", title=" A ", category=" Sports "), article("a", category="")], ARCHIVE)
    catalog.append_to_catalog(new.select(*reversed(new.columns), F.lit(1).alias("extra")), name)
    assert spark_rows(catalog.read_catalog_archive(spark, name)) == spark_rows(old.unionAll(new))
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    assert "published_day=2024-01-01/category_dir= Sports " in parts and len(parts) == 3
    with pytest.raises(Exception, match="title"):
        catalog.append_to_catalog(new.drop("title"), name)
    spark.sql(f"DROP TABLE {name}")


def test_live_archive_takes_batches_while_it_is_compacted(spark, scratch):
    lake = LiveArchive(spark, os.path.join(scratch, "lake"), ARCHIVE)
    batches = {name: spark.createDataFrame([article(name, day(d)) for d in days], ARCHIVE) for name, days in {"a": [1, 1, 2], "b": [1], "c": [3]}.items()}
    assert lake.read().count() == 0
    lake.compact()
    lake.append(batches["a"], "a")
    lake.append(batches["b"], "b")
    lake.compact()
    lake.append(batches["a"], "a")  # delivered again after it was folded in
    lake.append(batches["c"], "c")
    want = spark_rows(batches["a"].unionAll(batches["b"]).unionAll(batches["c"]))
    assert spark_rows(lake.read().drop("published_day")) == want
    # A compaction that stopped before its list of batches was written doesn't count.
    batches["c"].write.parquet(f"{lake.path}/generations/2/rows")
    assert spark_rows(lake.read().drop("published_day")) == want
    for _ in range(2):
        lake.compact()
        assert spark_rows(lake.read().drop("published_day")) == want
    files = [f for _, _, names in os.walk(f"{lake.path}/generations/2/rows") for f in names if f.endswith(".parquet")]
    assert len(files) == 3 and not os.path.exists(f"{lake.path}/generations/3")


def test_nights_take_every_message_once(spark, tables, scratch):
    nights = [dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 17, tzinfo=dt.timezone.utc)]
    once = maintenance.nightly_maintenance(spark, tables, nights, scratch)
    first = spark_rows(once)
    lake = LiveArchive(spark, f"{scratch}/archive", INGESTED)
    topic = messages.messages(spark, tables).where(F.col("timestamp") < F.lit(nights[1]))
    assert spark_rows(lake.read().select("partition", "offset")) == spark_rows(topic.select("partition", "offset"))
    maintenance.run_night(spark, tables, lake, f"{scratch}/days", nights[1])
    again = spark.read.parquet(f"{scratch}/days").select(*once.columns)
    assert spark_rows(again) == first and len({r[0] for r in first}) == 2
    assert lake.read().count() == topic.count()


def write(seq, time, title="t", tags=None, id="a"):
    row = dict.fromkeys(HOT_LOG.fieldNames()) | {"write_seq": seq, "id": id, "processing_timestamp": time, "title": title, "tags": tags}
    return tuple(row[c] for c in HOT_LOG.fieldNames())


def test_article_history(spark):
    log = spark.createDataFrame([
        write(1, None), write(2, day(1)), write(3, day(2), "lost"), write(4, day(2), "new", ["x", None]),
        write(5, day(3), "new", ["x", None]), write(6, day(4)), write(7, day(9), id="b"),
    ], HOT_LOG)
    history = lifecycle.article_history(log)
    got = {(r["write_seq"], r["valid_from"], r["valid_to"], r["title"]) for r in history.collect()}
    assert got == {(1, None, day(2), "t"), (4, day(2), day(4), "new"), (6, day(4), None, "t"), (7, day(9), None, "t")}
    for time, want in ((day(1), {1}), (day(2), {4}), (day(3, 23), {4}), (day(9), {6, 7})):
        assert {r["write_seq"] for r in lifecycle.as_of_time(history, time).collect()} == want


def test_history_shows_the_current_hot_table_at_the_end(spark, odd_tables):
    log = spark.read.parquet(os.path.join(odd_tables, "hot_articles.parquet"))
    now = lifecycle.as_of_time(lifecycle.article_history(log), dt.datetime(2030, 1, 1))
    columns = [c for c in now.columns if c not in ("write_seq", "valid_from", "valid_to")]
    assert spark_rows(now.select(*columns)) == spark_rows(lifecycle.current_hot(log).select(*columns))


def test_consolidated_articles(spark):
    columns = "key string, id string, title string, description string, author string, url string, published timestamp, category string, language string, tags array<string>, processing_timestamp timestamp, content string"
    one, two, three = (f"{n}0000000-0000-4000-8000-00000000000a" for n in "123")

    def store(*rows):
        full = [(key, i, title, None, None, None, None, None, None, tags, at, None) for key, i, title, tags, at in rows]
        return spark.createDataFrame(full, columns)

    stores = {
        "legacy": store(("l", one, "z", [], None), ("l", three, "z", [], day(1))),
        "archive": store(("a", f" {one.upper()}\n", "y", [], None), ("a", two, "p", ["b"], day(2)), ("a", two, "p", ["a", "z"], day(2)), ("a", "bad", "p", [], day(2)), ("a", None, "p", [], None)),
        "hot": store(("h", two, "old", [], day(1)), ("h", three, "a", [], day(1))),
    }
    got = {(r["id"], r["origin"], r["title"], tuple(r["tags"])) for r in lifecycle.consolidate(stores).collect()}
    assert got == {(one, "archive", "y", ()), (two, "archive", "p", ("b",)), (three, "hot", "a", ())}


def test_master_table_holds_every_valid_id(spark, tables, scratch):
    master = archive.consolidate_articles(spark, tables, os.path.join(scratch, "master"))
    ids = None
    for name in ("legacy_articles", "archive_articles", "hot_articles"):
        rows = spark.read.parquet(os.path.join(tables, f"{name}.parquet")).select(F.lower(F.regexp_replace("id", r"^\s+|\s+$", "")).alias("id"))
        ids = rows if ids is None else ids.unionAll(rows)
    hexes = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    assert spark_rows(master.select("id")) == spark_rows(ids.where(F.col("id").rlike(f"^{hexes}$")).distinct())


def test_lookups_of_absent_ids_skip_the_files(spark, scratch):
    ids = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    sinks.append_batch(ids.coalesce(1), scratch, "one")

    def rows_read(wanted):
        plan = spark.read.parquet(scratch).where(F.col("id") == wanted)._jdf.queryExecution()
        plan.toRdd().count()
        return plan.executedPlan().collectLeaves().head().metrics().get("numOutputRows").get().value()

    known = ids.first()[0]
    assert rows_read(known) > 0 and rows_read(known[:-6] + "abcdef") == 0


def test_takedown_removes_versions_and_copies_from_every_store(spark, scratch):
    def hot_row(seq, id_, description):
        row = dict.fromkeys(HOT_LOG.fieldNames()) | {"write_seq": seq, "id": id_, "description": description}
        return tuple(row[c] for c in HOT_LOG.fieldNames())

    hot_rows = [hot_row(1, "A", "first"), hot_row(2, "a ", "second"), hot_row(3, "b", "third"), hot_row(4, "b", "own"), hot_row(5, "c", " "), hot_row(6, "d", None)]
    archived = [article("k", id="a", description=" "), article("k", id=None, description="second"), article("k", id=None, description="second"), article("k", None, None, id="e", description="Second")]
    old = [("f", None, "third"), ("g", "own", "third"), ("A", None, "third"), ("h", "", "third")]
    spark.createDataFrame(hot_rows, HOT_LOG).write.parquet(f"{scratch}/hot_articles.parquet")
    spark.createDataFrame(archived, ARCHIVE).write.parquet(f"{scratch}/archive_articles.parquet")
    older = spark.createDataFrame(old, "id string, summary string, content string")
    for name in ("title", "author", "url", "category", "language", "source"):
        older = older.withColumn(name, F.lit(None).cast("string"))
    older.withColumn("published_at", F.lit(None).cast("timestamp")).withColumn("tags", F.lit(None).cast("string")).write.parquet(f"{scratch}/legacy_articles.parquet")

    ids = spark.createDataFrame([(" a",), ("A",), (None,), ("unknown",)], "id string")
    report = maintenance.takedown_articles(spark, scratch, ids, f"{scratch}/out")
    assert {tuple(r) for r in report.collect()} == {
        ("hot", "a", 2, True), ("hot", "b", 1, False), ("archive", "a", 1, True), ("archive", None, 2, False),
        ("legacy", "f", 1, False), ("legacy", "a", 1, True),
    }
    assert {r["write_seq"] for r in spark.read.parquet(f"{scratch}/out/hot").collect()} == {4, 5, 6}
    assert [r["id"] for r in sinks.read_archive(spark, f"{scratch}/out/archive", ARCHIVE).collect()] == ["e"]
    assert {r["id"] for r in spark.read.parquet(f"{scratch}/out/legacy").collect()} == {"g", "h"}


def test_changes_lead_from_one_state_to_the_next(spark):
    def write(seq, id_, hour, title, published=day(27)):
        row = dict.fromkeys(HOT_LOG.fieldNames()) | {"write_seq": seq, "id": id_, "title": title, "published": published}
        row["processing_timestamp"] = None if hour is None else day(27, hour) if hour < 24 else day(28, hour - 24)
        return tuple(row[c] for c in HOT_LOG.fieldNames())

    log = spark.createDataFrame([
        write(1, "same", 1, "x"), write(2, "same", 25, "x"), write(3, "edited", None, "x"), write(4, "edited", 24, None),
        write(5, "new", 30, "x"), write(6, "aged", 1, "x", day(21, 5)), write(7, "old", 25, "x", day(1)),
    ], HOT_LOG)
    found = lifecycle.changes(lifecycle.hot_at(log, day(28)), lifecycle.hot_at(log, day(29)), ["title", "published"])
    assert {(r["id"], r["op"], tuple(r["changed"]), r["title"]) for r in found.collect()} == {
        ("edited", "update", ("title",), None), ("new", "insert", (), "x"), ("aged", "delete", (), None),
    }


def test_a_repeated_batch_leaves_none_of_its_earlier_rows(spark, scratch):
    path = os.path.join(scratch, "archive")
    sinks.create_archive(spark, path, ARCHIVE)
    other, first, again = (spark.createDataFrame(rows, ARCHIVE) for rows in ([article("o", day(2))], [article("a"), article("b", day(2)), article("c", None, None)], [article("a")]))
    for rows, batch in ((other, "1"), (first, "2"), (again, "2")):
        sinks.archive_append(rows, path, batch)
    assert spark_rows(sinks.read_archive(spark, path, ARCHIVE).drop("published_day")) == spark_rows(other.unionAll(again))


def test_replay_leaves_other_rows_in_their_tasks(spark):
    stored = spark.range(100, numPartitions=4).select("id", F.struct(F.when(F.col("id") % 10 > 0, F.col("id") % 10).alias("d")).alias("_dir"))
    touched = stored.where("id IN (10, 11)").select("_dir")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = ingest_jobs.survivors(stored, touched, F.col("id") < 50)
        assert {r[0] for r in left.collect()} == {n for n in range(50, 100) if n % 10 in (0, 1)}
        assert left.rdd.getNumPartitions() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_days_beyond_the_calendar_share_a_folder(spark, scratch):
    # Made-up articles: two times in milliseconds were read as seconds, one lies before the year 1.
    path, seconds = os.path.join(scratch, "archive"), [1704088689000, 1703937551000, -63000000000, 1704067200, None]
    rows = spark.createDataFrame([article("a", None)], ARCHIVE).drop("published").crossJoin(spark.createDataFrame([(n,) for n in seconds], "n long"))
    sinks.archive_append(rows.withColumn("published", F.timestamp_seconds("n")).select(*ARCHIVE.fieldNames()), path, "1")
    assert len([d for d in os.listdir(f"{path}/ingest_batch=1") if d.startswith("published_day=")]) == 4
    stored = sinks.read_archive(spark, path, ARCHIVE)
    assert stored.count() == 5 and stored.where(~F.col("published_day").eqNullSafe(F.to_date("published"))).count() == 0
    assert stored.where("published_day = DATE'2024-01-01'").count() == 1


def test_many_days_with_few_rows_are_written_by_several_tasks(spark, scratch):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    rows = spark.createDataFrame([article("a", day(n)) for n in range(1, 31)], ARCHIVE)
    sinks.archive_append(rows, os.path.join(scratch, "archive"), "1")
    tasks = {f.split("-")[1] for _, _, files in os.walk(scratch) for f in files if f.startswith("part-")}
    assert len(tasks) > 1 and spark.conf.get(setting) == before
