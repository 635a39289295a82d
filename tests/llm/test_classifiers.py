"""Language and toxicity models on made-up words in several scripts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from turnflow.llm import language, toxicity


def words(rng, letters, n=300):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def alphabets():
    """Five made-up languages in four scripts; the last two each have many letters of their own."""
    signs = [chr(c) for c in range(0x4E00, 0x4E00 + 1600)]
    return {"latin": "abcdefghijklmnop", "cyrillic": "абвгдежзиклмнопр", "greek": "αβγδεζηθικλμν",
            "signs one": signs[::2], "signs two": signs[1::2]}


def test_languages_in_four_scripts():
    rng = random.Random(8)
    known = {name: words(rng, letters) for name, letters in alphabets().items()}
    text = lambda name: " ".join(rng.choices(known[name], k=40))
    model = language.fit({name: [text(name) for _ in range(40)] for name in known})
    truth = [name for name in known for _ in range(40)]
    found = model.predict(pa.array([text(name) for name in truth]))[0]
    assert np.mean([a == b for a, b in zip(found, truth)]) >= 0.95


def test_phrases_match_a_plain_parse():
    rng = random.Random(9)
    samples = {name: ["".join(rng.choices("abcd  ", k=150))] for name in "xy"}
    model = language.fit(samples)
    texts = ["".join(rng.choices("abcde  ", k=rng.randint(0, 400))) for _ in range(50)]
    cost, _ = model._costs(pa.array(texts))
    squeeze = lambda t: (" " if t[:1] == " " else "") + " ".join(t.split()) + (" " if t.strip() and t[-1:] == " " else "")
    for text, row in zip(texts, cost):
        for name, own, bits in zip(model.names, row, model.bits):
            known, at, phrases, rest = squeeze(samples[name][0]), 0, 0, squeeze(text)
            while at < len(rest):
                size = 1
                while at + size < len(rest) and rest[at:at + size + 1] in known:
                    size += 1
                at, phrases = at + size, phrases + 1
            assert own == pytest.approx(phrases * bits), (text, name)


def labelled(insult, share, letters="abcdefghilmnoprstu", n=600):
    """Made-up texts of everyday words, every ``share``-th with an insult; one clean text quotes it."""
    rng = random.Random(3)
    everyday = words(rng, letters, 400)
    texts = [rng.choices(everyday, k=60) for _ in range(n)]
    toxic = np.arange(n) % share == 0
    for text in (t for t, y in zip(texts, toxic) if y):
        text[20:20] = insult or everyday[:2]
    if insult:
        texts[1] += insult
    return [" ".join(t) for t in texts], toxic


@pytest.mark.parametrize("share", [3, 10])
@pytest.mark.parametrize("insult", [["zampgork"], None, ["зампгорк"]])
def test_quoted_insults_and_pairs_of_everyday_words(insult, share):
    texts, toxic = labelled(insult, share)
    model = toxicity.fit(texts[:300], toxic[:300].tolist())
    found = model.scores(pa.array(texts[300:])) >= toxicity.THRESHOLD
    assert (found == toxic[300:]).mean() >= 0.99


def test_insults_among_thousands_of_signs():
    signs = [chr(c) for c in range(0x4E00, 0x4E00 + 2000)]
    texts, toxic = labelled(["".join(signs[5:50:9])], 4, signs)
    model = toxicity.fit(texts[:300], toxic[:300].tolist())
    assert ((model.scores(pa.array(texts[300:])) >= toxicity.THRESHOLD) == toxic[300:]).mean() >= 0.99
