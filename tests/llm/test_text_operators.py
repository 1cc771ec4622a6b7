"""The text operators against plain versions, round trips and odd rows. All texts, URLs, licence
notices and pages here are made up for the tests."""

import hashlib
import math
import os
import random
import struct
import time
import zlib

import pytest
from tokenizers import Tokenizer

from slicewise.llm.decontamination import find_passages
from slicewise.llm.html_text import extract_text, main_text
from slicewise.llm.licenses import evaluate_expression, scan_licenses
from slicewise.llm.ngram_join import near_duplicate_groups
from slicewise.llm.passage_classifier import score_quality, train_quality_model
from slicewise.llm.quality_rules import judge_quality
from slicewise.llm.token_files import read_token_files, write_token_files
from slicewise.llm.unigram import decode, encode, encode_and_decode
from slicewise.llm.url_filter import filter_urls, train_url_model
from slicewise.llm.warc import MAGIC, read_archives, write_archives

ODD = ["", None, " \n\t", "one", "a  b \n c ", "x" * 30_000, "é ü 🎉 ▁ 　", "<|endoftext|> it's"]


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", "and", "to"]) if draw.random() < 0.4 else
                    "".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 9)))
                    for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Random prose, copies with some words changed, and odd rows, with a column ``id`` that the
    operators must not confuse with their own."""
    texts = [prose(i) for i in range(12)]
    draw = random.Random(5)
    for i in range(60):
        words = texts[i % 4].split()
        for _ in range(i % 5):
            words[draw.randrange(len(words))] = f"changed{i}"
        texts.append(" ".join(words))
    rows = [(n, t, "en", "x", "y") for n, t in enumerate(texts + ODD)] + [(3, texts[3], None, "x", "y")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, id string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = {r.doc_id: r for r in near_duplicate_groups(docs, shingle_words=4, percent=85).collect()}
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} \
            if words else set()
    root = {i: i for i in sets}
    for _ in range(5):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} \
        == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicate_groups(empty).count() == 0


def test_quality_rules_count_as_plain_python_does(docs, empty, spark):
    loops = spark.createDataFrame([(900, "a b c d e a b c d e a b\nx y\nx y\n\n", "en"),
                                   (901, "# one | two\n" * 9, "en")], "doc_id long, text string, lang string")
    table = docs.select("doc_id", "text", "lang").union(loops)
    got = {r.doc_id: r for r in judge_quality(table).collect()}
    for row in table.collect():
        text = row.text or ""
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} \
            if len(words) < 500 else set()
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated)), row.text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in range(12))
    assert judge_quality(empty).count() == 0


def test_licenses(spark, docs, empty):
    rows = [(1, "Foo: CC-BY\ngeneral public license. All RIGHTS, reserved"), (2, None),
            (3, "SPDX-License-Identifier: (MIT OR GPL-3.0) AND Apache-2.0\nx")]
    got = {r.doc_id: r for r in
           scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][1:] == (9, 3, 1, 6, "cc-by,gpl,reserved", "cc-by,gpl,reserved", 1.0)
    assert got[2][1:] == (0, 0, None, None, "", "", 0.0)
    assert got[3].labels == "apache-2.0,gpl-3.0,mit" and got[3].score == 0.1
    assert evaluate_expression("MIT AND (GPL-3.0 OR")[0] == ["mit", "gpl-3.0"]
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(empty).count() == 0


def test_passages_are_found_with_edits(spark, docs, empty):
    items = spark.createDataFrame(
        [(1, prose(70, 40)), (2, prose(71, 30)), (3, None), (4, "short")], "item_id long, text string")
    whole, edited = prose(70, 40), list(prose(71, 30))
    for place in range(5, len(edited), 25):
        edited[place] = "#"
    rows = [(1, prose(80) + whole + prose(81)), (2, prose(82) + "".join(edited)), (3, prose(83)),
            (4, whole.upper().replace(" ", "\n")), (5, None), (6, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_passages(table, items).collect()}
    assert set(got) == {(1, 1), (2, 2), (4, 1)}
    assert (got[1, 1].first, got[1, 1].last) == (len(prose(80)), len(prose(80)) + len(whole))
    assert got[2, 2].edits == edited.count("#")
    assert find_passages(docs, items).count() == 0 and find_passages(empty, items).count() == 0


def test_short_passages_are_found(spark):
    items = ["q7z", "12345678", "klmnopqrstuv", "klmnopqrstuvwxyz0123", "ABCDEFGHIJKLMNOPQRSTUVWXYZ01234", " "]
    texts = ["Q7Z", "12345678", "klmnop#rstuv", "klmnop#rstuvw#yz0123", "ABCDEFG#IJKLMNO#QRSTUVW#YZ01234", "-"]
    table = spark.createDataFrame([(i, f"... {t} ...") for i, t in enumerate(texts)], "doc_id long, text string")
    got = find_passages(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first, r.last, r.edits) for r in got.collect()} \
        == {(i, i, 4, 4 + len(texts[i]), texts[i].count("#")) for i in range(5)} \
        | {(3, 2, 4, 16, 1), (4, 2, 14, 26, 1), (4, 3, 14, 34, 2)}


def test_token_files_equal_the_tokenizer(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, f"{tmp_path}/tokens", path, 2)
    got = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    start = 0
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (row.id, row.start, row.tokens) == (doc.doc_id, start, ids)
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    write_token_files(empty, f"{tmp_path}/none", path, 2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_quality_model_on_unseen_documents(spark, docs, empty):
    rows = [(i, prose(i) if i % 2 else prose(i).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(table.drop("quality"), table.where("doc_id < 100"))
    scores = {r.doc_id: r.score for r in score_quality(table.where("doc_id >= 100"), model).collect()}
    assert all((score > 0.5) == (i % 2 == 1) for i, score in scores.items())
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    untrained = train_quality_model(table, table.limit(0))
    assert score_quality(table, untrained).count() == 200 and score_quality(empty, model).count() == 0


def test_pieces_give_texts_back(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = sorted((r.doc_id, r.text) for r in decode(encode(docs, path), path).collect())
    assert got == sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert encode(empty, path).count() == 0
    both = encode_and_decode(docs, path)
    assert sorted((r.doc_id, r.text) for r in both.collect()) == got
    assert sorted((r.doc_id, r.pieces) for r in both.collect()) == sorted(
        (r.doc_id, r.pieces) for r in encode(docs, path).collect())
    assert encode_and_decode(empty, path).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>t</title><script>var a='<p>'</script></head><body><nav><a>Home</a></nav>"
            "<div class='sidebar'><p>Aside, with, commas</div><article><h1>Title</h1><p>One &amp; "
            "two,\n three<p>Four<form>mail</form><div class='comments'><p>Nice, nice</div></article>"
            "<footer>f</footer>")
    assert main_text(page) == "Title\n\nOne & two, three\n\nFour"
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in extract_text(table).collect()}
    assert got[1].n_chars == len(main_text(page)) and got[2].text == got[3].text == ""


def test_wrappers_named_like_furniture_keep_their_text():
    text = "<h1>Title</h1><p>One, two, three.</p><p>Four, five.</p>"
    menu = "<div class='menu'><a>Home</a></div>"
    readers = "<div class='comments'><article class='comment'><p>" + "Nice, nice. " * 40 + "</article></div>"
    for inner in (text, f"<article>{text}</article>"):
        for page in (f"<div class='content has-sidebar'>{menu}{inner}</div>{readers}",
                     f"<form action='/'>{menu}<div>{inner}</div>{readers}</form>"):
            assert main_text(page) == "Title\n\nOne, two, three.\n\nFour, five.", page


def test_short_sections_without_an_article_are_kept():
    long = "Many words, with commas, in a row. " * 20
    page = ("<header><p>Site</p></header><div><ul><li><a>Home</a><li><a>News</a></ul></div><div>"
            f"<div><h2>A</h2><p>{long}</p><p>{long}</p></div><div><h2>B</h2><p>Short.</p></div>"
            "<div><div><h2>C</h2><p>See <a>this</a> as well.</p></div></div></div><footer>f</footer>")
    assert main_text(page).split("\n\n") == ["A", long.strip(), long.strip(), "B", "Short.", "C",
                                             "See this as well."]


def test_archives_with_records_inside_payloads(spark, tmp_path):
    inner = MAGIC + "WARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    bodies = ["", None, inner, inner * 40, inner * 40, "é" * 600, "é" * 600, "x" * 999, "x" * 999]
    rows = [(i, None if i == 1 else "http://a/\r\nb", body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    write_archives(table, f"{tmp_path}/a")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {int(r.record_id): r for r in read_archives(spark, f"{tmp_path}/a/archives").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == len(rows)
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].refers_to == {3: "4", 5: "6"}.get(i)
        assert bytes(got[i].payload) == (b"" if i in (3, 5) else data)


def test_archives_with_long_urls(spark, tmp_path):
    urls = [f"http://a/{i}?q=" + "x" * (100_000 if i == 3 else 10) for i in range(12)]
    table = spark.createDataFrame([(i, url, f"{i} " * 3_000) for i, url in enumerate(urls)],
                                  "page_id long, url string, html string").coalesce(1)
    write_archives(table, f"{tmp_path}/a")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {int(r.record_id): r.uri for r in read_archives(spark, f"{tmp_path}/a/archives").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == dict(enumerate(urls))


def test_repeated_payloads_are_listed_in_parallel(spark, tmp_path):
    table = spark.range(80).selectExpr("id page_id", "'u' url", "repeat(string(id % 40), 1000) html")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_archives(table, f"{tmp_path}/a")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    shared = spark.read.parquet(f"{tmp_path}/a/shared")
    assert sorted(r.keeper for r in shared.collect()) == list(range(40, 80))
    assert len(shared.inputFiles()) > 1


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "http://A.Com", "http://a.com/x?q#f", "https://b.example.com/en/1",
            "https://www.example.com/en/1", "http://x.net/es/", "ftp://notnet/es/"]
    urls += [f"http://h{i}.com/{i}" for i in range(30)] + [f"http://h{i}.net/es/{i}" for i in range(30)]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/")]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in filter_urls(table, rules).collect()}
    assert [got[i].rule for i in range(9)] == [None, None, None, None, "com/", "example.com/en/",
                                               "www.example.com/en/", "net/es/", None]
    assert (got[3].host, got[3].path, got[4].path) == ("a.com", "", "/x")
    assert {r.verdict for r in got.values()} == {"allow", "block"} and got[5].verdict == "block"
    assert filter_urls(table.limit(0), rules).count() == 0


def test_suffixes_of_all_labelled_urls_count(spark):
    rows = [(f"http://h{i % 20}.com/{i}", f"h{i % 20}.com", f"/{i}", float(i % 2)) for i in range(60)]
    labelled = spark.createDataFrame(rows, "url string, host string, path string, blocked double")
    _, suffixes = train_url_model(labelled, max_urls=8)
    assert {r.suffix: (round(r.suffix_blocked, 9), round(r.suffix_seen, 9)) for r in suffixes.collect()} \
        == {f"h{i}.com": (0.8 if i % 2 else 0.2, round(math.log(4), 9)) for i in range(20)}


def test_many_tags_and_long_runs_of_one_character_take_little_time(spark):
    tags = "SPDX-License-Identifier: MIT OR GPL-3.0\n" * 25_000
    texts = spark.createDataFrame([(1, tags), (2, "x" + "-" * 1_000_000)], "doc_id long, text string")
    begin = time.monotonic()
    row = scan_licenses(texts).where("doc_id = 1").first()
    assert (row.labels, row.score) == ("gpl-3.0,mit", 0.1)
    items = spark.createDataFrame([(7, "-" * 100), (8, "Name: " + "-" * 40 + " Date: " + "-" * 40)],
                                  "item_id long, text string")
    assert [tuple(r) for r in find_passages(texts, items).collect()] == [(2, 7, 1, 101, 0)]
    assert time.monotonic() - begin < 60


def test_blanks_to_fill_in_are_found(spark):
    form = "Name: ---------------- Town: ------------- Signed: -----------------"
    found = find_passages(
        spark.createDataFrame([(1, f"{prose(1)} {form} {prose(2)}"), (2, "-" * 300),
                               (3, form.replace("Town", "City"))], "doc_id long, text string"),
        spark.createDataFrame([(5, form)], "item_id long, text string"))
    assert sorted((r.doc_id, r.edits) for r in found.collect()) == [(1, 0), (3, 4)]


PAGE = ("<html><body><nav><a href='/'>Home</a></nav><main><article><h1>Title</h1>{}<p>One, two and more "
        "words.</p></article>{}</main><footer>f</footer></body></html>")


@pytest.mark.parametrize("inside, beside, text", [
    ("<h2 id='related-work'>Related work</h2>", "", "Related work"),
    ("<h2 id='data-sharing'>Sharing</h2>", "", "Sharing"),
    ("<p id='notice'>Noticed</p>", "", "Noticed"),
    ("<section id='social-history' class='social-history'><p>History</p></section>", "", "History"),
    ("<p data-x=it's>Quoted</p>", "", "Quoted"),
    ("<p title='a > b'>Larger</p>", "", "Larger"),
    ("", "<section><h2>Notes</h2></section>", "Notes"),
    ("<div class='related-links'><p>More</p></div>", "<div class='ad'>Buy</div>", None),
])
def test_names_do_not_make_text_furniture(inside, beside, text):
    rest = ["One, two and more words."]
    want = ["Title"] + ([text] if text and inside else []) + rest + ([text] if text and beside else [])
    assert main_text(PAGE.format(inside, beside)).split("\n\n") == want


def test_scores_choose_the_container_without_an_article():
    long = "Many words, with commas, in a row. " * 20
    page = f"<div><div class='text'><p>{long}</p><p>End.</p></div><div class='rail'><p>Buy now!</p></div></div>"
    assert main_text(page) == f"{long.strip()}\n\nEnd."


@pytest.mark.parametrize("part", ["<a ", "<a x=\"", "<b>", "<section>", "</b>", "<i><p></b>", "<!--"])
def test_broken_pages_take_little_time(part):
    begin = time.monotonic()
    main_text("<p>x" + part * (600_000 // len(part)))
    assert time.monotonic() - begin < 20
