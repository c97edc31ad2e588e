"""The whole cleaning pipeline over a small corpus made up for the test."""

import os

import corpus_pipeline
from wardline.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 120) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 4001}" for i in range(n))


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    shared, item = prose(900, 60), prose(901, 30)
    texts = {i: prose(i) for i in range(1, 9)}
    texts |= {20: texts[1], 21: texts[2] + " end", 22: prose(22) + " " + shared, 23: prose(23) + " " + shared, 24: prose(24) + " " + item, 25: None, 26: ""}
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    before = {f for f in os.listdir(work_dir(spark)) if f.startswith("sketches")}
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Copies (20, 21) and the benchmark item (24) are gone; all that is clean is left.
    assert set(kept) == {*range(1, 9), 22, 23, 25, 26}
    assert len(kept[23].ids) < len(kept[22].ids)  # the second copy of the shared passage was cut
    left = [f for f in os.listdir(work_dir(spark)) if f.startswith("sketches") and f not in before]
    assert not any(os.path.exists(os.path.join(work_dir(spark), f, "data")) for f in left)
