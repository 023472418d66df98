import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline


def test_each_step_takes_what_the_last_one_kept(spark, tmp_path):
    text = lambda i, n=80: " ".join(f"Word{i}x{k}" for k in range(n)) + "."
    rows = [
        (1, text(1), "en", "a", 9),
        (2, text(1) + " end", "en", "a", 9),  # near copy
        (3, text(3) + " " + text("bench", 12), "en", None, None),  # holds the benchmark item
        (4, "short", None, "a", 9),
        (5, None, "en", "a", None),
        (6, text(6), None, None, None),
    ]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=columns), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"item_id": [1], "text": [text("bench", 12)]}), tmp_path / "benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 6}
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, step in corpus_pipeline.STAGES[:2]:
        assert step(spark, docs.limit(0), str(tmp_path)).columns == columns


def test_one_row_of_each_group_stays(spark, tmp_path):
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(80))
    rows = [(1, text(1)), (1, text(1)), (2, text(1) + " end"), (None, text(1)), (None, text(3)), (None, text(3)), (None, text(3) + " end"), (4, text(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert len(kept) == 3 and {(1, text(1)), (4, text(4))} < set(kept)
    assert [i for i, own in kept if own.startswith(text(3))] == [None]


def test_other_columns_survive_every_step(spark, tmp_path):
    text = lambda i: ". ".join(f"Word{i}x{k} is here" for k in range(80)) + "."
    extra = ["dropped_id", "unnamed", "n_lines", "n_removed", "row", "judged", "others", "id", "length"]
    rows = [(i, text(i), "en", "a", 9, *[f"{name}{i}" for name in extra]) for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra))
    spark.createDataFrame([(1, "another text")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert sorted(r[5:] for r in kept.collect()) == [r[5:] for r in rows]


def test_texts_reach_python_in_small_batches(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes], pa.int64())})

    for step in (corpus_pipeline.drop_low_quality, corpus_pipeline.to_tokens):
        own = spark.newSession()
        docs = own.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text", "'en' AS lang", "'a' AS source", "5000L AS n_chars")
        step(own, docs, str(tmp_path))
        found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 15_000_000 and max(found) < 4_000_000
    own.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    corpus_pipeline.to_tokens(own, docs, str(tmp_path))
    assert own.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1m"
