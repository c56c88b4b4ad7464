"""Text operators against brute force, exact round trips and hand-written
expectations. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hirelake.llm import html_text, language_id, mixing, repeated_passages, sentence_pieces, simhash, style_rules, token_store, warc
from hirelake.llm.column_tokens import ColumnTokenizer
from hirelake.session import work_dir

DOCS = "doc_id long, text string, source string, id string"


def words_of(text):
    return (text or "").encode().split()


def random_text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, shared passages and odd texts; the
    column ``id`` clashes with names that operators could use."""
    rng = random.Random(5)
    passage = random_text(rng, 60)
    base = random_text(rng, 120)
    texts = [random_text(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [f"{random_text(rng, 50)}\n{passage}\t{random_text(rng, 30)}" for _ in range(5)]
    texts += [base] * 4 + [base.replace("w7", "W7", 1), base + " end", "same " * 90, "same " * 34]
    texts += [None, "", "  \t\n", "a", "x\x0by\x0cz", "été à la naïve " * 12, random_text(rng, 30_000)]
    texts += [base[: len(base) // 2] + " changed " + base[len(base) // 2 :] for _ in range(3)]
    out = [(i, t, f"s{i % 4}" if i % 9 else None, "x") for i, t in enumerate(texts)]
    return [*out, out[3], out[42], (None, texts[41], "s1", None), (None, None, None, None)]


# --- Visible text ------------------------------------------------------------

@pytest.mark.parametrize("html, text", [
    (None, None),
    ("", ""),
    ("<p>One  two<br>three<p>Four <b>fi</b>ve", "One two\nthree\n\nFour five"),
    ("<ul><li>a<li>b<ol start=9><li>c</ol></ul>d", "- a\n- b\n  9. c\n\nd"),
    ("<table><tr><th>Name<th>Qty<tr><td>fig &amp; date<td>12</table>", "Name        Qty\nfig & date  12"),
    ("<table><tr><td colspan=2>wide title<tr><td>a<td>b</table>", "wide title\na  b"),
    ("<style>.x, #y{color:red;display: none}</style><div class='b x'>no</div><i id=y>no</i>yes", "yes"),
    ("<div hidden>no<p>no</div><span style='display:none'>no</span>yes<script>no()</script>", "yes"),
    ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>", "yes"),
    ("<details><summary>More</summary>no</details><details open>yes</details>", "More\nyes"),
    ("a<pre>  x\n   y</pre>b", "a\n\n  x\n   y\n\nb"),
    ("a</b></p><![odd]><td>b", "a\n\nb"),
    ("<table>x<b><td>a<tr><td><p>b<p>c</table>d", "x\na\nb\n\nc\n\nd"),
    ("so <math><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn><annotation>no</annotation></math> holds", "so x2=4 holds"),
    ("<math display=block><mtable><mtr><mtd>1</mtd><mtd>2</mtd></mtr><mtr><mtd>3</mtd></mtr></mtable></math>", "1 2\n3"),
    ("a<svg><title>no</title><desc>no</desc><defs><text>no</text></defs>no<path d='M0'/><text>North</text><text>South</text></svg>b", "a\nNorth\nSouth\nb"),
    ("<svg><switch><foreignObject><div>yes</div></foreignObject><text>no</text></switch><g display=none><text>no</text></g></svg>", "yes"),
    ("<svg><path d='M0'><p>yes", "yes"),
    ("<style>@media print{.nav{display:none}} .x{display:none}</style><p class=nav>yes<p class=x>no", "yes"),
    ("<style>@media only screen and (max-width: 600px) {.a{color:red} .b{display:none}}</style><p class=b>yes", "yes"),
    ("<style>@media screen and (min-width:600px){.a{color:red}.b{display:none}}</style><p class=b>no<p>yes", "yes"),
    ("<style media=print>p{display:none}</style><p>yes", "yes"),
    ("<head><title>no</title><p>Hello", "Hello"),
    ("<html><head> <meta charset=utf-8><script>no()</script>\n Hello <b>you</b>", "Hello you"),
    ("<head><basefont size=3><noscript><img>no</noscript><head><link><td>a</td><title>no</title>b", "ab"),
])
def test_page_is_laid_out(html, text):
    assert html_text.render(html) == text


@pytest.mark.parametrize("media, applies", [
    ("", True), ("screen", True), ("print", False), ("not print", True), ("print, (min-width: 40em)", True),
    ("not screen and (color)", False), ("(400px <= width <= 700px)", False), ("(width >= 600px)", True),
    ("screen and not (hover)", False), ("(not (hover)) or (orientation: landscape)", True),
    ("(prefers-color-scheme: dark)", False), ("(-webkit-min-device-pixel-ratio: 2)", False), ("(unheard-of: 1)", False),
])
def test_media_conditions(media, applies):
    assert style_rules.on_screen(media) == applies


def test_deep_pages_and_other_columns(spark):
    deep = "<div><ul><li>" * 3000 + "end"
    pages = spark.createDataFrame([(1, deep, "old"), (2, None, "old"), (2, "<p>b", None)], "page_id int, html string, text string")
    found = html_text.extract_text(pages).collect()
    assert [(r.page_id, r.text and r.text.split()[-1]) for r in found] == [(1, "end"), (2, None), (2, "b")]
    assert html_text.extract_text(pages.limit(0)).collect() == []


# --- Near duplicates ---------------------------------------------------------

def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    groups = [{p} for p in set(prints)]
    merged = True
    while merged:
        merged = False
        for i, a in enumerate(groups):
            for b in groups[i + 1 :]:
                if any((x ^ y).bit_count() <= distance for x in a for y in b):
                    a |= b
                    groups.remove(b)
                    merged = True
                    break
    return groups


def test_fingerprint_matches_its_definition(rows):
    for _, text, _, _ in rows[:60]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_exactly_the_near_fingerprints(spark, distance):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(8)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centers for _ in range(12)} | {0}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), distance).collect()
    found = {p: {p} for p in prints}
    for link in links:
        a, b = link.a % (1 << 64), link.b % (1 << 64)
        assert (a ^ b).bit_count() <= distance
        joined = found[a] | found[b]
        for p in joined:
            found[p] = joined
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in plain_groups(prints, distance)}


def test_groups_of_near_duplicates(spark, rows):
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = Counter((r[0], plain_fingerprint(r[1])) for r in rows)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in found) == prints
    for group in plain_groups([p for _, p in prints], 2):
        ids = [i for i, p in prints if p in group and i is not None]
        assert {r.component_id for r in found if r.fingerprint % (1 << 64) in group} == {min(ids)}
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.component_id for r in found})
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_unrelated_texts_stay_without_ids_of_their_own(spark):
    texts = [random_text(random.Random(seed), 80) for seed in range(5)]
    rows = [(i, t, None, None) for i, t in zip([None, None, 7, 7, 8], texts)]
    kept = simhash.keep_one_of_each(spark.createDataFrame([*rows, rows[0], rows[2]], DOCS)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter((i, t) for i, t, _, _ in rows)


# --- Repeated passages -------------------------------------------------------

def plain_removal(texts, window):
    starts = Counter(tuple(w[i : i + window]) for w in map(words_of, texts) for i in range(len(w) - window + 1))
    out = []
    for words in map(words_of, texts):
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            if starts[tuple(words[i : i + window])] > 1:
                gone[i : i + window] = True
        out.append((len(words), int(gone.sum()), [w for w, g in zip(words, gone) if not g]))
    return out


@pytest.mark.parametrize("window, group_size", [(35, 20_000), (12, 20_000), (12, 1)])
def test_repeated_passages_go(spark, rows, window, group_size):
    # group_size 1 splits every group by a longer prefix.
    docs = spark.createDataFrame(rows, DOCS)
    found = repeated_passages.remove_repeated_passages(docs, window=window, group_size=group_size).collect()
    expected = [(r[0], n, gone, b" ".join(left)) for r, (n, gone, left) in zip(rows, plain_removal([r[1] for r in rows], window))]
    assert Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in found) == Counter(expected)
    untouched = {(r[0], r[1]) for r in rows} & {(r.doc_id, r.text) for r in found if not r.n_removed}
    assert len(untouched) >= 40 and all(r.text is not None or r.n_words == 0 for r in found)


def test_smallest_of_each_window_at_any_position():
    values = np.random.default_rng(0).integers(0, 50, (1 << 24) + 500).astype(np.uint64)
    found = repeated_passages.smallest_in_windows(values, 28)
    assert len(found) == len(values) - 27
    for i in [*range(100), *range((1 << 24) - 60, len(found))]:
        assert found[i] == i + np.argmin(values[i : i + 28])


def test_no_passage_in_an_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


# --- Source mix --------------------------------------------------------------

def plain_targets(sizes, weights):
    total, capped = sum(sizes), set()
    while True:
        rest = total - sum(3 * sizes[i] for i in capped)
        share = sum(w for i, w in enumerate(weights) if i not in capped)
        above = {i for i, w in enumerate(weights) if i not in capped and rest * w / share > 3 * sizes[i]}
        if not above:
            return [3 * s if i in capped else rest * w / share for i, (s, w) in enumerate(zip(sizes, weights))]
        capped |= above


def test_sources_meet_their_targets(spark, rows):
    rows = [*rows, (900, "one two", "a tiny one", None), (901, " ", "an empty one", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))
    found = mixing.mix(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((r[0], len(words_of(r[1]))) for r in rows)
    names = sorted({r[2] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = [sum(len(words_of(r[1])) for r in rows if r[2] == s) for s in names]
    expected = plain_targets(sizes, [1 + i % 3 for i in range(len(names))])
    for name, size, target in zip(names, sizes, expected):
        own = [r for r in found if r.source == name]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 0.5 + 1e-6
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
    again = mixing.mix(docs.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(words_of(r.text)) for r in mixed) == sum(r.taken for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_with_given_weights(spark, rows):
    docs = spark.createDataFrame([(i, "a b c d", "x" if i < 50 else "y", None) for i in range(100)], DOCS)
    weights = spark.createDataFrame([("x", 3.0), ("y", 1.0)], "source string, weight double")
    taken = {r.source: r.n for r in mixing.mix(docs, weights).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert taken == {"x": 300, "y": 100}


# --- Pieces and tokens -------------------------------------------------------

def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_decode_exactly(spark, rows):
    import sentencepiece

    path = model_file("piece_bpe_32k.model")
    extra = [(700, "  two  spaces ", None, None), (701, "日本語 テスト 🤗\n\tx's", None, None), (702, "aaaaaaa" * 40, None, None)]
    docs = spark.createDataFrame([*rows, *extra], DOCS)
    found = sentence_pieces.decode(sentence_pieces.encode(docs, path), path).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((r[0], r[1], None if r[1] is None else tuple(library.encode(r[1]))) for r in [*rows, *extra])
    assert Counter((r.doc_id, r.text, None if r.ids is None else tuple(r.ids)) for r in found) == expected


@pytest.mark.parametrize("texts", [[], [""] * 3000, [None, "", " ", "  a ", "\n b", "é"], ["a b"] * 5])
def test_batches_of_odd_texts_decode_exactly(texts):
    model = sentence_pieces.PieceModel(sentence_pieces.read_model(model_file("piece_bpe_32k.model")))
    ids = [None if t is None else np.frombuffer(model.encode([t])[0], "<i4").tolist() for t in texts]
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts
    cut = [model.bytes[b] for b in "日".encode()[:2]]
    assert model.decode(pa.array([cut, [None]], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", None]


def test_unigram_pieces_have_the_best_score():
    """A hand-made unigram model, against trying every segmentation."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.pieces.add(piece="<unk>", score=0, type=2)
    rng = random.Random(1)
    names = sorted({"".join(rng.choice("ab▁") for _ in range(1)) + "".join(rng.choice("ab") for _ in range(rng.randrange(4))) for _ in range(60)})
    for name in {*names, "a", "b", "▁"}:
        proto.pieces.add(piece=name, score=-rng.uniform(1, 9) * len(name) ** 0.5, type=1)
    model = sentence_pieces.PieceModel(proto.SerializeToString())

    def best(word):
        if not word:
            return 0.0
        return max(model.scores[word[:i]] + best(word[i:]) for i in range(1, len(word) + 1) if word[:i] in model.scores)

    words = [" " + "".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in range(80)]
    by_id = {i: p for p, i in model.ids.items()}
    for word, ids in zip(words, model.encode_words(words)):
        pieces = [by_id[i] for i in np.frombuffer(ids, "<i4").tolist()]
        assert "".join(pieces) == word.replace(" ", "▁")
        assert sum(model.scores[p] for p in pieces) == pytest.approx(best(word.replace(" ", "▁")))


def test_packed_ids_are_addressable():
    rng = np.random.default_rng(0)
    ids = np.concatenate([rng.integers(0, 300, 3000), rng.integers(0, 1 << 32, 700), [0, 255, 256, 65535, 65536]]).astype(np.uint32)
    rng.shuffle(ids)
    opened = token_store.TokenFile(token_store.pack(ids))
    assert len(opened) == len(ids) and [opened[i] for i in range(len(ids))] == ids.tolist()
    for low, high in [(0, len(ids)), (5, 5), (511, 514), (1000, 2300), (len(ids), len(ids))]:
        assert opened.read(low, high).tolist() == ids[low:high].tolist()
    assert len(token_store.TokenFile(token_store.pack(ids[:0]))) == 0


def test_token_files_round_trip(spark, rows, monkeypatch):
    from tokenizers import Tokenizer

    path = model_file("byte_bpe_50k.json")
    special = ["<|endoftext|> a  b ", "a <|endoftext|> b", "a<|endoftext|>b  <|endoftext|>"]
    docs = spark.createDataFrame([*rows, *((800 + i, t, None, None) for i, t in enumerate(special))], DOCS)
    index = token_store.write_tokens(docs, work_dir(spark, "tokens"), path, end_id=2)
    found = token_store.read_tokens(index).collect()
    tokenizer = Tokenizer.from_file(path)
    texts = [r[1] for r in rows] + special
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in found) == Counter(zip([r[0] for r in rows] + [800, 801, 802], map(zlib.crc32, ids)))
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist().count(50256) for r in found if (r.doc_id or 0) >= 800} == {800: 1, 801: 1, 802: 2}
    at = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == at
        at += len(row.ids) // 4
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None] == sorted(r[0] for r in [*rows, (800,), (801,), (802,)] if r[0] is not None)
    empty = token_store.write_tokens(docs.limit(0), work_dir(spark, "tokens"), path, end_id=2)
    assert token_store.read_tokens(empty).count() == 0


def test_new_words_share_calls_of_the_tokenizer(monkeypatch):
    import tokenizers

    with open(model_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = tokenizers.Tokenizer.from_str(definition)
    calls = []

    class Counting:
        from_str = staticmethod(lambda _: Counting())
        get_vocab = staticmethod(library.get_vocab)

        @staticmethod
        def encode_batch_fast(texts, **options):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    rng = random.Random(3)
    # Made up for the test: odd blanks, signs and a special token in any order.
    parts = ["a", "bc", " ", " ", "\n", "\t", "\xa0", "\u3000", "\x85", "\x1c", ".", "é", "'s", "<|endoftext|>"]
    odd = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    plain = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(50)]
    encode = ColumnTokenizer(definition)
    for texts in (plain, odd):
        ids = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
        assert encode(pa.array(texts, pa.string())) == ids
        if texts is plain:
            assert len(calls) < 500  # for 5,000 different words


# --- Archives ----------------------------------------------------------------

def test_archives_round_trip(spark):
    page = "<p>été " + "x" * 120
    rows = [(i, f"http://a.example/{i}", t) for i, t in enumerate([page, "short", page, None, "short", "", "y" * 300_000, page])]
    rows += [(20, "http://b.example/ü\r\nx", "z" * 200), (21, None, "z" * 200), (20, None, "z" * 200)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    index = warc.write_archives(pages, work_dir(spark, "archives"))
    found = warc.read_records(index).collect()
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html, i)
    expected = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != i
        expected[str(i), "revisit" if again else "response", str(first[html]) if again else None, len(data), hashlib.sha256(data).hexdigest()] += 1
    assert Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found) == expected
    assert {bytes(r.payload).decode() for r in found if r.record_type == "response"} == {html or "" for _, _, html in rows}
    some = warc.read_records(index.filter("page_id in (1, 6)")).collect()
    assert {r.record_id: r.url for r in some} == {"1": "http://a.example/1", "6": "http://a.example/6"}
    assert warc.read_records(warc.write_archives(pages.limit(0), work_dir(spark, "archives"))).count() == 0


# --- Language ----------------------------------------------------------------

@pytest.fixture(scope="module")
def language_model(spark):
    return language_id.fit(spark.createDataFrame(labelled(range(60)), "text string, lang string"))


def labelled(seeds):
    """Invented sentences from a few common words of each language."""
    common = {"en": "the and of with which house river under morning they were going", "de": "der und mit nicht haus fluss unter morgen sie waren gehen wieder",
              "fr": "le et avec pas maison rivière sous matin ils étaient aller encore"}
    return [(" ".join(random.Random(f"{lang}{s}").choices(w.split(), k=12)), lang) for lang, w in common.items() for s in seeds]


def test_language_of_held_out_texts(spark, language_model):
    docs = spark.createDataFrame([(t, lang) for t, lang in labelled(range(100, 130))], "text string, truth string")
    found = language_id.identify(docs, language_model).collect()
    assert sum(r.language == r.truth for r in found) >= 0.95 * len(found)


def test_other_evidence_decides_where_the_text_cannot(spark, language_model):
    rows = [(i, "der fluss und das haus am morgen", None, "news.example.de") for i in range(40)]
    rows += [(100, "12 + 7", "fr-CA", None), (101, "", None, "www.example.fr"), (102, None, None, None), (103, "!", None, "news.example.de"),
             (104, "тхе анд оф витх хоусе ривер ундер морнинг", None, None)]
    docs = spark.createDataFrame(rows, "id int, text string, declared string, host string").withColumn("language", F.lit("clash"))
    found = {r.id: r.language for r in language_id.identify(docs, language_model, declared=F.col("declared"), host=F.col("host")).collect()}
    assert len(found) == len(rows)
    assert (found[0], found[100], found[101], found[103], found[104]) == ("de", "fr", "fr", "de", "und")
    assert language_id.identify(docs.limit(0), language_model).count() == 0
