"""Text operators against plain versions that try everything, on small random input. All texts,
URLs, licence notices and benchmark items here are made up for the tests."""

import math
import os
import random
import re
import unicodedata
from collections import Counter

import pytest

from slicewise.llm.decontamination import find_passages
from slicewise.llm.licenses import NOTICES, scan_licenses
from slicewise.llm.quality_rules import COMMON_WORDS, MIN_CLASS_CHARS, MIN_COMMON_WORDS, judge_quality
from slicewise.llm.unigram import PieceModel, encode, piece_bytes
from slicewise.llm.url_filter import filter_urls


def test_rules_for_urls(spark):
    draw = random.Random(1)
    hosts = ["com", "a.com", "A.com", "b.a.com", "xa.com", "a.org", "org", "c.a.org"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/de/en/", "/EN/"]
    rules = [("allow", "com/"), ("block", "a.com/en/"), ("allow", "b.a.com/"), ("block", "a.org/"),
             ("allow", "a.org/en"), ("block", "b.a.com/en/x")]
    urls = [draw.choice(["http://", "ftp://", "", "//"]) + draw.choice(hosts) + draw.choice(paths)
            + draw.choice(["", "?u=http://a.com/en/", "#/en/", "?", "://"]) for _ in range(400)]

    def plain(url):
        if "://" not in url:
            return "", "", None
        rest = re.split("[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [rule for _, rule in rules if path.startswith(rule[rule.index("/"):])
                and f".{host}".endswith("." + rule[:rule.index("/")])]
        return host, path, max(fits, key=len, default=None)

    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {rule: verdict for verdict, rule in rules}
    for row in filter_urls(table, rules).collect():
        assert (row.host, row.path, row.rule) == plain(urls[row.page_id]), urls[row.page_id]
        assert row.verdict == verdicts.get(row.rule, row.verdict)


def test_places_of_licence_notices(spark):
    draw = random.Random(2)
    words = "cc by CC BY general public license all rights reserved Reserved by2 ccé é".split()
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", "\n", ", ", "_"])
                     for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += ["cc by " * 50, "all rights " * 20 + "reserved"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in scan_licenses(table).collect():
        found = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub(
            "[A-Z]", lambda letter: letter[0].lower(), texts[row.doc_id]))
        places = sorted((i, label) for phrase, label in NOTICES.items() for i in range(len(found))
                        if found[i:i + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base, row.base_labels) == (
            len(found), len(places), ",".join(sorted({label for _, label in places})))
        assert (row.first_word, row.last_word) == (
            (places[0][0], places[-1][0]) if places else (None, None))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_distances_from_the_language(spark):
    draw = random.Random(3)
    vocabulary = {lang: ["".join(draw.choice("abcdeÉ1,#") for _ in range(draw.randint(1, 6)))
                         for _ in range(size)] for lang, size in (("aa", 90), ("bb", 12), (None, 50))}
    rows = [(i, " ".join(draw.choices(vocabulary[lang], range(len(vocabulary[lang]), 0, -1),
                                      k=draw.randrange(150))), lang)
            for i, lang in enumerate(list(vocabulary) * 25)] + [(900, None, "aa"), (901, "", "cc")]

    def shares(counts):
        return [n / sum(counts) for n in counts] if sum(counts) else None

    def distance(one, other):
        middle = [(a + b) / 2 for a, b in zip(one, other, strict=True)]
        return math.sqrt(max(0.0, sum(a * math.log2(a / m) / 2 for part in (one, other)
                                      for a, m in zip(part, middle, strict=True) if a)))

    def classes(text):
        letters = "".join(text.split())
        kinds = Counter("upper" if unicodedata.category(c) == "Lu" else "digit" if c in "0123456789"
                        else "point" if c in ".,;:!?'\"()-" else "symbol" if c in "#*$%&|<>"
                        else "other" for c in letters)
        return [kinds[kind] for kind in ("upper", "digit", "point", "symbol", "other")]

    measured = {}
    for lang in {row[2] for row in rows}:
        texts = {i: text or "" for i, text, of in rows if of == lang}
        uses = Counter(word for text in texts.values() for word in text.split())
        frequent = sorted(uses, key=lambda word: (-uses[word], word.encode()))[:COMMON_WORDS]
        common = {i: [text.split().count(word) for word in frequent]
                  + [sum(word not in frequent for word in text.split())] for i, text in texts.items()}
        for at, counts, size, least in (
                (0, {i: classes(text) for i, text in texts.items()}, lambda t: len("".join(t.split())),
                 MIN_CLASS_CHARS), (1, common, lambda t: len(t.split()), MIN_COMMON_WORDS)):
            known = [s for c in counts.values() if (s := shares(c))]
            mean = [sum(column) / len(known) for column in zip(*known, strict=True)]
            for i, text in texts.items():
                measured[i, at] = distance(shares(counts[i]), mean) if size(text) >= least else None
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = judge_quality(table).collect()
    assert len(judged) == len(rows) and any(row.word_distance for row in judged)
    for row in judged:
        assert row.class_distance == pytest.approx(measured[row.doc_id, 0], abs=1e-6)
        assert row.word_distance == pytest.approx(measured[row.doc_id, 1], abs=1e-6)


def test_best_segmentation(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        serialized = file.read()
    model, names = PieceModel(serialized), piece_bytes(serialized)
    score = dict(zip(model.ids.tolist(), model.scores.tolist(), strict=True))
    pieces = {names[i].decode(): value for i, value in score.items()}
    longest = max(map(len, pieces))
    draw = random.Random(4)
    texts = ["".join(draw.choice(["the ", "ing", "un", "er", " ", "  ", "é", "🎉", "x", "ation", "Qz", "\n"])
                     for _ in range(draw.randint(1, 40))) for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode(table, path).collect():
        text = " " + texts[row.doc_id]
        best = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                if text[start:end] in pieces:
                    best[end] = max(best[end], best[start] + pieces[text[start:end]])
            if text[end - 1] not in pieces:
                best[end] = max(best[end], best[end - 1] + model.lowest)
        assert b"".join(names[i] for i in row.pieces).decode() == text
        heads = sum(i not in score and names[i][0] & 0xC0 != 0x80 for i in row.pieces)
        total = sum(score.get(i, 0.0) for i in row.pieces) + heads * model.lowest
        assert total == pytest.approx(best[-1]), text


def test_passages_within_the_edit_budget(spark):
    draw = random.Random(5)

    def letters(size):
        return "".join(draw.choice("abcdefgh ") for _ in range(size)).replace("  ", "xy").strip()

    items = [letters(size) for size in (24, 40, 57, 80, 120)]
    texts = []
    for i in range(120):
        copy = list(items[i % 5])
        for _ in range(draw.randrange(len(copy) // 6)):
            place = draw.randrange(len(copy))
            copy[place] = draw.choice(["", "#", copy[place] + "#"])
        texts.append(letters(draw.randrange(90)) + "".join(copy) + letters(draw.randrange(90)))

    def fewest_edits(item, text):
        line = [0] * (len(text) + 1)
        for i, letter in enumerate(item, 1):
            above, line = line, [i]
            for j, other in enumerate(text, 1):
                line.append(min(above[j - 1] + (letter != other), above[j] + 1, line[j - 1] + 1))
        return min(line)

    want = {(d, i): edits for d, text in enumerate(texts) for i, item in enumerate(items)
            if (edits := fewest_edits(item, text)) <= len(item) * 10 // 100}
    found = find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = {}
    for row in found.collect():
        key = row.doc_id, row.item_id
        got[key] = min(row.edits, got.get(key, row.edits))
    assert got == want and 20 < len(want) < 120
