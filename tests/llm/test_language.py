"""Language models against a plain computation, and a rare language in another script."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from math import log2

import numpy as np

from tessera.llm import classifier, language


def plain_bits(training: list[bytes], text: bytes) -> float:
    counts = [Counter() for _ in range(4)]
    for body in training:
        for i in range(3, len(body) + 3):
            for order in range(4):
                counts[order][(b"\n\n\n" + body)[i - order:i + 1]] += 1
    total, text = 0.0, b"\n\n\n" + text
    for i in range(3, len(text)):
        for order in range(3, -1, -1):
            context = text[i - order:i]
            after = [n for run, n in counts[order].items() if run[:-1] == context]
            if n := counts[order][text[i - order:i + 1]]:
                total -= log2(n / (sum(after) + len(after)))
                break
            total -= log2(len(after) / (sum(after) + len(after))) if after else 0
        else:
            total += 8
    return total


def test_code_lengths_and_rare_script(spark):
    words = {"en": "the river and stone were quiet".split(), "ru": "тихая река текла мимо камней".split(), "bg": "тихата река течеше край камъните".split()}
    draw = np.random.default_rng(3)
    made = [(name, " ".join(draw.choice(words[name], 30))) for name, n in (("en", 200), ("ru", 4), ("bg", 4)) for _ in range(n)]
    model = language.train(spark.createDataFrame(made + [("en", made[0][1])] * 50 + [("en", None), (None, "x")], "lang string, text string"), max_docs=30)
    assert model.languages == ["bg", "en", "ru"]
    text = "тихая река текла, quiet".encode()
    russian = [body.encode() for name, body in made if name == "ru"]
    assert np.isclose(model.code_lengths([np.frombuffer(text, np.uint8)])[0, 2], plain_bits(russian, text))
    asked = spark.createDataFrame([(1, "река текла мимо"), (2, "река течеше край"), (3, "stone and river"), (4, None), (5, "42 !")], "id long, text string")
    assert {r.id: r.lang_pred for r in language.predict(asked, model).collect()} == {1: "ru", 2: "bg", 3: "en", 4: "und", 5: "und"}


def test_scoring_many_texts_takes_little_memory():
    draw = np.random.default_rng(5)
    texts = [draw.integers(97, 123, 4000).astype(np.uint8) for _ in range(1000)]
    tree = language.ContextTree(*np.unique(language.grams(texts[0], np.full(3, 10, np.uint8)), return_counts=True))
    tracemalloc.start()
    language.LanguageModel(["en"], [tree]).code_lengths(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6


def test_classifier_on_held_out_texts(spark):
    draw = np.random.default_rng(4)
    made = [(i, " ".join(draw.choice([f"{'good' if i % 2 else 'poor'}{j}" for j in range(40)] + [f"any{j}" for j in range(40)], 30)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(made + [(900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    weights = classifier.train(docs.where("doc_id < 300"), "quality")
    got = {r.doc_id: r.score for r in classifier.score(docs.where("doc_id >= 300"), weights).collect()}
    assert len(got) == 102 and got[900] == got[901]
    assert np.mean([(got[i] > 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
