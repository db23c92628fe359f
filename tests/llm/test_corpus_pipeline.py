"""The corpus pipeline on a small made-up corpus with copies, an insult and an address in it."""
import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")


def test_each_stage_removes_what_it_should_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ne", "sul", "ke", "da"]) for _ in range(rng.randint(2, 4)))
    prose = lambda n=120: " ".join(word() for _ in range(n))
    texts = {i: prose() + (" nitwit blockhead nitwit" if i % 4 == 0 else "") for i in range(400)}
    clean = {i for i in texts if i % 4}
    texts |= {1000: texts[1].replace(" ", "  "), 1001: texts[2], 1002: f"{prose()} write to ann@mail.example", 1003: None, 1004: prose(4000)}
    texts[1005] = texts[1004] + " end"
    docs = spark.createDataFrame([(i, t, t and len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.staged(stage(spark, left, str(tmp_path)), name)
        assert left.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in left.collect()}
    assert not {i for i in range(0, 400, 4)} & set(kept["remove_toxic"]) and len(clean - set(kept["remove_toxic"])) <= 3
    assert not {1000, 1001} & set(kept["remove_copies"]) and set(kept["remove_toxic"]) - {1000, 1001} == set(kept["remove_copies"])
    assert 1004 in kept["remove_near_copies"] and 1003 in kept["remove_near_copies"]
    assert kept["redact_personal_data"][1002].endswith("write to [EMAIL]")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["redact_personal_data"])
