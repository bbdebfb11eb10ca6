"""The corpus pipeline from start to end, on documents made up for the test."""

import random

import corpus_pipeline
from rigsync.llm.tokens import TokenTable
from rigsync.llm.text import word_chunks


def test_pipeline_keeps_good_distinct_untested_documents(spark, tmp_path):
    dice = random.Random(6)
    vocabulary = ["".join(dice.choices("abcdefghiklmnoprstu", k=dice.randint(2, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(dice.choices(vocabulary, k=n)).capitalize() + "."
    junk = lambda n: " ".join(dice.choices(["$$$", "BUY", "click!!!", "###", "%%%"], k=n))
    item = prose(20)
    texts = {i: prose(80) if i % 2 else junk(80) for i in range(400)}
    good = prose(100)
    texts |= {401: good, 402: good, 403: good + " Once more.", 405: prose(30) + " " + item + " " + prose(30), 407: None, 409: prose(60) + " yes"}
    key = "AKIA" + "Q7" * 8  # no real credential
    texts[411] = f"{prose(50)} {key}"
    # score, leaked, kept_id and others clash with names that stages use inside.
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, leaked string, kept_id string, others string"
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "s", "l", "k", "o") for i, t in texts.items()], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        row = kept.where("doc_id = 409").first()
        assert (row["score"], row["leaked"], row["kept_id"], row["others"], row["text"]) == ("s", "l", "k", "o", texts[409])
    left = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert {i for i in left if i < 400} == set(range(1, 400, 2))
    assert 401 in left and not {402, 403, 405} & set(left)
    assert key not in left[411]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(left)


def test_a_full_word_table_still_gives_the_tokenizers_ids():
    import os

    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    dice = random.Random(2)
    words = ["".join(dice.choices("abcdefghij", k=dice.randint(1, 9))) for _ in range(3000)]
    table, tokenizer = TokenTable(path, pool=400), Tokenizer.from_file(path)
    for _ in range(150):
        text = " ".join(dice.choices(words, k=dice.randint(1, 300)))
        (chunk,) = word_chunks(pa.array([text]))
        assert table.ids(chunk)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
