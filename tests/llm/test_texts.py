"""Text operators against brute force, the tokenizer libraries, and exact round trips."""

import collections
import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from trinet.llm import bpe, html_text, language, leaks, ngram_join, repeated_text, token_counts, top_k, warc
from trinet.llm import chat, queries

ODD_TEXTS = [None, "", " ", "one", "é" * 700, "ab" * 900, "x" * 3000, "<s> a</s>  b <|endoftext|>\n\n c\u0000😀 ﬁ"]


def frame(spark, texts):
    """Rows with a null id, a repeated id, and a column whose name the operators use themselves."""
    ids = [None if i == 1 else 0 if i == 2 else i for i in range(len(texts))]
    rows = [(i, t, n, "own") for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n INT, size STRING")


def sentences(rnd, words, count):
    return " ".join(rnd.choice(words) for _ in range(count))


def test_repeated_strings_are_cut_out(spark):
    rnd, length = random.Random(5), 100
    pool = ["".join(rnd.choice("abcdé ") for _ in range(rnd.randint(50, 300))) for _ in range(8)]
    texts = ODD_TEXTS + ["abcdefghijklmnop" * 40] + [
        "".join(rnd.choice(pool) if rnd.random() < 0.5 else sentences(rnd, "abcdefgh", 90) for _ in range(4))
        for _ in range(30)
    ]
    found = {r.n: r for r in repeated_text.remove_repeats(frame(spark, texts), length).collect()}
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        assert bytes(found[n].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert (found[n].n_removed, found[n].n_spans) == (sum(gone), len(bytes(gone).replace(b"\0", b" ").split()))


def test_remaining_text_is_given_beside_its_digest(spark, tmp_path):
    twice = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    rows = [(1, "é" + twice + "one"), (2, twice + "two é"), (3, None)]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.repeated_text_removed(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, "éone"), (2, "two é"), (3, "")]
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in found)


def test_repeated_passages_are_counted_in_words(spark):
    rnd, length = random.Random(8), 51
    pool = [sentences(rnd, ["a", "b", "é", "longer"], n) for n in (30, 50, 51, 52, 60, 140, 300)]
    texts = ODD_TEXTS + ["a " * 400, " \n b" * 51] + [
        " \n".join(rnd.choice(pool) if rnd.random() < 0.6 else sentences(rnd, "abcdefgh", 40) for _ in range(5))
        for _ in range(30)
    ]
    found = {r.n: r for r in repeated_text.remove_repeats(frame(spark, texts), length, words=True).collect()}
    data = [(t or "").encode().split() for t in texts]
    seen = collections.Counter(tuple(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    for n, d in enumerate(data):
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[tuple(d[i : i + length])] > 1:
                gone.update(range(i, i + length))
        assert bytes(found[n].kept).split() == [w for i, w in enumerate(d) if i not in gone]


@pytest.mark.parametrize("split_sets, block_shingles", [(2000, 4_000_000), (3, 300)])
def test_near_duplicate_groups(spark, monkeypatch, split_sets, block_shingles):
    monkeypatch.setattr(ngram_join, "SPLIT_SETS", split_sets)
    rnd, words = random.Random(3), [f"w{i}" for i in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = sentences(rnd, words, rnd.randint(3, 120)).split()
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy).upper() if rnd.random() < 0.3 else " ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    groups = ngram_join.near_duplicate_groups(df, block_shingles=block_shingles)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in groups.collect()) == [
        (i, len(s), label[i]) for i, s in enumerate(sets)
    ]


def test_sets_of_unlike_size_are_told_apart_before_they_are_sent(spark):
    sizes = {1: [10, 100, 12, 90, 1000], 20: [50, 70]}
    rows = [(hub, hub + i, n) for hub, found in sizes.items() for i, n in enumerate(found)]
    left = ngram_join._near_in_size(spark.createDataFrame(rows, "hub BIGINT, set_id BIGINT, n BIGINT"), 80)
    assert sorted(map(tuple, left.collect())) == [(1, 1, 10), (1, 3, 12), (2, 2, 100), (2, 4, 90)]


def test_long_words_count_as_in_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model, rnd = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.PieceModel(path), random.Random(6)
    parts = ["abcdefghijklmnopqrstuvwxyz", "etains", ["et", "er", "ation", "in", "the"], "的一是不了人我在", "-=", "x", ["ab"]]
    words = ["".join(rnd.choice(p) for _ in range(n)) for n in (3, 33, 70, 400, 5000) for p in parts for _ in range(3)]
    marked = [token_counts.SPACE + w for w in words]
    assert model.count(marked).tolist() == [len(library.encode(w)) for w in words]
    start = time.process_time()
    long = "".join(rnd.choice(parts[0]) for _ in range(200_000))
    assert model.count([token_counts.SPACE + long])[0] == len(library.encode(long))
    assert time.process_time() - start < 20


def test_token_counts_and_ids_match_the_libraries(spark, small_dir):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    counted = token_counts.with_token_counts(frame(spark, texts), pieces).collect()
    assert {r.n: r.n_tokens for r in counted} == {n: len(model.encode(t or "")) for n, t in enumerate(texts)}

    path = os.path.join(folder, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for r in bpe.with_token_ids(frame(spark, texts), path).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(texts[r.n] or "", add_special_tokens=False).ids
        assert r.decoded == (texts[r.n] or "")


@pytest.mark.parametrize("block_rows, query_rows", [(16_384, 4_096), (50, 2)])
def test_top_k_is_exact(spark, monkeypatch, block_rows, query_rows):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(top_k, "QUERY_ROWS", query_rows)
    rnd = np.random.default_rng(2)
    vectors = rnd.integers(-20, 20, (300, 7))
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None), (901, [None] * 7), rows[3]], "vec_id BIGINT, v ARRAY<BIGINT>")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_k.top_k(df, df.where("vec_id % 50 = 0"), 5).collect())
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want


def test_top_k_gives_a_task_one_block_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 40)
    df = spark.range(400).selectExpr("id AS vec_id", "array(id, 1L) AS v")
    plan = top_k.top_k(df, df.where("vec_id % 50 = 0"))._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_languages_of_held_out_documents(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_language_model(df.where("doc_id % 4 <> 2"))
    found = language.with_language(df.where("doc_id % 4 = 2"), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = {r.n: r.lang_pred for r in language.with_language(frame(spark, ODD_TEXTS), model).collect()}
    assert [odd[n] for n in range(3)] == ["und"] * 3
    empty = language.fit_language_model(df.limit(0))
    assert {r.lang_pred for r in language.with_language(frame(spark, ODD_TEXTS), empty).collect()} == {"und"}


def test_archive_round_trip_with_segments(spark, scratch_dir):
    html = [None, "", "short", "short", "long é " * 400, "long é " * 400, "z" * 40_000]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id BIGINT, url STRING, html STRING")
    warc.write_warc(pages, f"{scratch_dir}/warc", segment_chars=1500)
    records = {r.target_uri[9:]: r for r in warc.read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert all(r.complete for r in records.values())
    assert records["4"].warc_type == "revisit" and records["4"].refers_to == "<urn:page:5>"
    for i in (0, 1, 2, 3, 5, 6):
        assert bytes(records[str(i)].payload) == (html[i] or "").encode()


def test_chat_round_trip_and_templates_that_rewrite_history(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "\\</s> \\[INST]"), ("system", None), ("assistant", "")]
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    rows = chat.format_turns(df).orderBy("turn").collect()
    assert [chat.read_turn(r.output) for r in rows] == [(r, t or "") for r, t in turns]
    assert [chat.unescape(r.output[r.loss_start : r.loss_end]) for r in rows] == ["", turns[1][1], "", ""]
    assert not any(r.rewrites_history for r in rows)
    latest_only = chat.format_turns(df, lambda turns: f"{len(turns)}:{turns[-1][1]};")
    assert [r.rewrites_history for r in latest_only.orderBy("turn").collect()] == [False, True, True, True]


def test_templates_see_all_earlier_turns(spark):
    # Made-up turns.
    rows = [(1, i, "user" if i % 2 else "assistant", f"text {i}") for i in range(1, 15)]
    df = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")

    def numbered(turns):
        first = "(shortened)" if len(turns) == 12 else turns[0][1]
        return "".join(f"{n}. {first if n == 1 else text}\n" for n, (_, text) in enumerate(turns, 1))

    got = {r.turn: r for r in chat.format_turns(df, numbered).collect()}
    # Turn 12 changes the first turn, and turn 13 changes it back.
    assert [t for t in sorted(got) if got[t].rewrites_history] == [12, 13]
    assert got[11].output == "11. text 11\n" and got[14].output == "14. text 14\n"
    assert got[12].output.startswith("1. (shortened)\n2. text 2\n")


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='ad'>Buy this now, it is really cheap.</div><article><h1>A &amp; B</h1><p>First  <b>long</b>\nparagraph"
        " with several words in it.<p>Second.</article><div id='comments'><p>Nice article, thanks for it!</p></div>"
        "<footer>&copy; someone</footer></body></html>"
    )
    df = spark.createDataFrame([(0, page), (1, None), (2, "")], "page_id BIGINT, html STRING")
    got = {r.page_id: r.text for r in html_text.with_main_text(df).collect()}
    assert got == {0: "A & B\n\nFirst long paragraph with several words in it.\n\nSecond.", 1: "", 2: ""}


def test_articles_inside_wrappers_named_like_side_parts():
    tree = html_text.default_tree()
    text = "<article><h2 id='search'>Search</h2><section id='related-work'><p>Some words.</p></section></article>"
    for wrapper in ("<div class='content-sidebar-wrap'>", "<div class='wide sidebar'>", "<form id=page>", "<div id=comments>"):
        assert html_text.main_text(f"<body>{wrapper}{text}", tree) == "Search\n\nSome words."
    # Comments after the article and teasers beside it stay out, also those marked up as articles.
    around = "<aside><article>Teaser</article></aside>{}<div class='list comments'><article>Made-up comment</article></div>"
    assert html_text.main_text(around.format(text), tree) == "Search\n\nSome words."


@pytest.mark.parametrize("name", [
    "cookie-notice", "cookie-banner", "ad-slot", "comment-list", "user-comments", "comments-area", "related-posts",
    "share-buttons", "newsletter-signup", "sidebar-left",
])
def test_side_parts_named_in_several_words(name):
    tree = html_text.default_tree()
    side, body = f"<div class='box {name}'><p>{'Aside ' * 40}</p></div>", f"<p>{'Body ' * 60}</p>"
    for page in (f"{side}<article>{body}</article>", f"<article>{body}{side}{body}</article>", f"<div>{body}{side}</div>"):
        assert set(html_text.main_text(page, tree).split()) == {"Body"}
    assert html_text.main_text(f"<div class='{name}'><article>{body}</article></div>", tree).split()[0] == "Body"


def test_time_of_unclosed_tags():
    tree = html_text.default_tree()
    page = "<p>Text</p>" + "<svg x='" * 200_000
    start = time.process_time()
    assert html_text.main_text(page, tree).startswith("Text")
    assert time.process_time() - start < 20
    assert html_text.main_text("<article><p>a</p> b < c <!-- > d", tree).split() == "a b < c".split()


def test_long_paragraphs_of_plain_pages():
    tree = html_text.default_tree()
    for sizes in ((2, 300, 60), (3, 90), (40,), (4, 70, 5, 35, 6, 200, 30)):
        blocks = [" ".join(["word"] * n) for n in sizes]
        page = "<div><a href='/'>Home</a></div><div>" + "".join(f"<p>{b}</p>" for b in blocks) + "</div><p><a href='/'>Top</a>"
        assert html_text.main_text(page, tree).split("\n\n") == blocks


@pytest.mark.parametrize("markup, shown", [
    ("<svg class='icon' viewBox='0 0 1 1'/>", ""), ("<svg aria-label='a > b' />", ""), ("<svg><text>x</text></svg>", ""),
    ("<button>Go", "Go"), ("<select><option>One</select>", ""), ("<button-group></button-group>", ""),
    ("<title-bar>Bar</title-bar>", "Bar"), ("<iframe src='/x'>", ""), ("<script>'<p>'</script >", ""),
])
def test_text_after_elements_without_text(markup, shown):
    page = f"<article><p>Before</p>{markup}<p>After</p><button>Send</button><svg><path/></svg><p>End</p></article>"
    assert html_text.main_text(page, html_text.default_tree()).split() == ["Before", *shown.split(), "After", "End"]


def test_leaks_inside_long_documents(spark):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    items = [(i, sentences(rnd, words, n)) for i, n in enumerate((3, 8, 30, 60))] + [(8, None), (9, "")]
    texts = ODD_TEXTS + [f"{sentences(rnd, words, 900)} {t.upper()}, {sentences(rnd, words, 50)}" for _, t in items[:4]]
    found = leaks.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    assert sorted((r.n, r.item_id) for r in found.collect()) == [(len(ODD_TEXTS) + i, i) for i in range(4)]


def test_empty_tables(spark):
    none = frame(spark, ODD_TEXTS).where(F.lit(False))
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    assert repeated_text.remove_repeats(none).count() == 0
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert leaks.find_leaks(frame(spark, ODD_TEXTS), items).count() == 0
