"""Phrase mining against a plain count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rigsync.llm import phrases

DOCS = "doc_id long, text string, lang string, n string, phrase string"


def plain(rows, least, top):
    """The same result by counting every phrase in a dictionary."""
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            around = [b for other, b in f.items() if len(other) > len(phrase) and b >= least
                      and any(other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))]
            if any(100 * b >= 80 * a for b in around):
                continue
            score, _, left, right = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_words", [150, 1 << 20])
def test_phrases_match_a_plain_count(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "PART_WORDS", 5 * shard_words)
    dice = random.Random(3)
    vocabulary = ["Über", "the", "THE", "of", "a", "new", "york", "city", "x-1", "🙂", " ", "end"]
    fixed = ["new york city hall", "New York", "of the", "a a a a a"]
    texts = [(None, "en"), ("", None), (" . \t\n", "en"), ("one", None), ("alone, alone", "zz"), ("the " * 3000, "en")]
    for _ in range(150):
        words = [dice.choice(fixed) if dice.random() < 0.3 else dice.choice(vocabulary) + dice.choice(["", "", "", ".", ",", "\n"]) for _ in range(dice.randint(0, 40))]
        texts.append((dice.choice([" ", "\t ", "  "]).join(words), dice.choice(["en", "en", "de", None, "und"])))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, lang, "own", "own") for i, (t, lang) in enumerate(texts)], DOCS).repartition(3)
    got = sorted(tuple(r) for r in phrases.find_phrases(docs, least=12, top=25, shard_words=shard_words).collect())
    assert got == plain(texts, 12, 25)
    assert got


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_phrases_grow_to_both_sides():
    text = np.random.default_rng(5).integers(0, 4, 300)
    text[-1] = 4
    index = phrases.PhraseIndex(text)
    found = index.single()
    for leftwards in (True, False, True):
        found = index.grow(found, leftwards)
        size = found[0].shape[1]
        want = Counter(tuple(text[i:i + size].tolist()) for i in range(len(text) - size + 1))
        assert {tuple(w): n for w, n in zip(found[0].tolist(), found[3].tolist())} == {w: n for w, n in want.items() if 4 not in w}
