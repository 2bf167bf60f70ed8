"""The corpus pipeline as a whole, over invented documents."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def text_of(rng, words, count=60):
    return " ".join(rng.choice(words) for _ in range(count))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_effect_and_clean_texts_stay(spark, scratch_dir):
    # Invented words: a text's kind shows in them.
    rng = random.Random(8)
    plain, poor, rude = ([f"{kind}{k}" for k in range(300)] for kind in ("plain", "poor", "rude"))
    texts = [text_of(rng, (plain, plain, poor, rude)[k % 4]) for k in range(800)]
    clean = [k for k in range(800) if k % 4 < 2]
    labels = [(k, int(k % 4 != 2), int(k % 4 == 3)) for k in range(800)]
    copies = {800 + k: texts[clean[k]] for k in range(20)}
    near = {900 + k: texts[clean[40 + k]] + " plain1" for k in range(20)}
    rows = [*enumerate(texts), *copies.items(), *near.items()]
    folder = f"{scratch_dir}/corpus"
    spark.createDataFrame([(k, text, "en", "web", len(text)) for k, text in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")

    packed = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(packed["doc_id"])
    assert not kept & {k for k in range(800) if k % 4 >= 2}
    for group in [{clean[k], 800 + k} for k in range(20)] + [{clean[40 + k], 900 + k} for k in range(20)]:
        assert len(kept & group) == 1
    alone = set(clean[20:40]) | set(clean[60:])
    assert alone <= kept

    for _, pieces in packed.sort_values("start").groupby("doc_id"):
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert (pieces["doc_tokens"] == pieces["length"].sum()).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 1024
