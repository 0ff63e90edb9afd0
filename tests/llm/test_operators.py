"""Each operator on small made-up rows: against brute force, the tokenizers library, or known answers."""

import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import jobs
from quarry.llm.components import connected_components
from quarry.llm.histogram_sort import balanced_shards
from quarry.llm.language import fit_languages, identify_languages, keep_identified, letter_words
from quarry.llm.packing import SpacedTextEncoder, SumOfSquaresPacker, pack_documents
from quarry.llm.page_text import extract_main_text, leaf_blocks
from quarry.llm.pair_index_bpe import decode_documents, encode_documents
from quarry.llm.pivot_search import nearest_by_inner_product
from quarry.llm.simhash import fingerprint, keep_first_of_groups, near_duplicates
from quarry.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from quarry.llm.url_filter import judge_urls
from quarry.llm.weighted_sampling import WeightedSampler, compare_with_edits

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Texts made up for these tests: NULL, empty, white space, repeats, foreign scripts, special tokens, one very long.
TEXTS = [None, "", "  \n ", "one two three four five six", "one two three four five six", "It's  the\tlast 'word'.\n\n", "½² 日本語 é İ ΟΔΟΣ",
         "a<|endoftext|> b", "aaaa aaa aa a", "12345 \x1c x\u00a0y", "long words " * 9000]
# Column names that the operators use themselves.
CLASHING = "doc_id long, text string, key int, `group` int, member int, print int, range int, piece int, size int"


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, *[k] * 7) for k, t in enumerate(texts)], CLASHING)


def by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_encoding_equals_the_library(spark):
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    found = by_key(encode_documents(spark, documents(spark), f"{TOKENIZERS}/byte_bpe_50k.json"))
    for k, text in enumerate(TEXTS):
        assert found[k]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert found[k]["n_tokens"] == len(found[k]["ids"])


def test_stored_ids_become_text_again(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    found = by_key(decode_documents(spark, encode_documents(spark, documents(spark), path), path))
    assert [found[k]["text"] for k in range(len(TEXTS))] == [t or "" for t in TEXTS]


def test_packing_keeps_every_token_once(spark):
    library = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = pack_documents(spark, documents(spark), f"{TOKENIZERS}/word_bpe_49k.json", capacity=64).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for k, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            own = pieces.pop((k, piece))
            part = ids[start:start + 64]
            assert (own["start"], own["length"], own["ids"]) == (start, len(part), part.tolist())
    assert not pieces
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 64
    assert len(used) <= -(-sum(used.values()) // 64) + 1


def test_packed_places_have_checksums_of_their_ids(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = jobs.packed_documents(spark, scratch).collect()
    assert rows[0].asDict().keys() == {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"}
    found = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in rows}
    for k, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 4096):
            assert found.pop((k, start)) == zlib.crc32(ids[start:start + 4096].tobytes())
    assert not found


def test_places_are_found_without_moving_the_ids(spark, scratch):
    rows = [(None, "one two"), (None, None), (1, "three four five"), (1, "three four five"), (2, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    packed = jobs.packed_documents(spark, scratch)
    assert "own_ids_crc32#" in (plan := packed._jdf.queryExecution().executedPlan().toString()) and "own_ids#" not in plan
    library = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    sums = [(k, zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for k, t in rows]
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in packed.collect()) == Counter(sums)


def test_parts_of_words_are_encoded_once_for_packing(monkeypatch):
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = SpacedTextEncoder(file.read())
    encoded, encode_words = [], encoder._encoder.encode_words
    monkeypatch.setattr(encoder._encoder, "encode_words", lambda words: encoded.extend(words) or encode_words(words))
    blocks = [["The house, the HOUSE.", None, "it's \"Émile's\" house"], ["house! (the house)", "", "İzmir², 日本 x日"],
              ["the<|endoftext|>house", "a\x1cb", " \u2003house\n"]]
    for texts in blocks:
        for text, ids in zip(texts, encoder.encode_texts(texts), strict=True):
            assert ids.tolist() == encoder._library.encode(text or "", add_special_tokens=False).ids
    assert encoded.count(b"house") == encoded.count(b"the") == 1


def test_packer_takes_the_least_sum_of_squares():
    draw = np.random.default_rng(3)
    packer, gaps = SumOfSquaresPacker(12), Counter()
    for length in draw.integers(1, 13, 400).tolist():
        def after(gap):
            changed = gaps.copy()
            changed[gap] -= 1
            changed[gap - length] += gap > length
            return sum(n * n for n in changed.values())

        fitting = [g for g in gaps if g >= length and gaps[g]]
        gap = min(fitting, key=lambda g: (after(g), g), default=12)
        assert packer.place(length)[1] == 12 - gap
        if gap < 12:
            gaps[gap] -= 1
        if gap > length:
            gaps[gap - length] += 1


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(draw.choice(words, 40)) for _ in range(60)]
    texts += [" ".join([*t.split()[:-1], "end"]) for t in texts[:30]] + [*TEXTS, *["same text here again"] * 40]
    prints = [fingerprint(t.encode() if t else None) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = by_key(near_duplicates(spark, documents(spark, texts)))
    assert {k: r["component_id"] for k, r in found.items()} == dict(enumerate(label))
    assert all(int(r["fingerprint"], 16) == prints[k] for k, r in found.items())
    kept = keep_first_of_groups(spark, documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label)) and kept.columns == documents(spark).columns


def test_fingerprint_is_the_majority_of_shingle_bits():
    digests = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d a")]
    assert fingerprint(b"A b\x0bC  d a") == sum(1 << k for k in range(64) if sum(d >> k & 1 for d in digests) * 2 > 3)


def test_components_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(0, 60)] + [(100 + k, 100) for k in range(1, 9)]
    found = connected_components(spark.createDataFrame(chain[::-1], "a long, b long")).collect()
    assert {r["vertex"]: r["root"] for r in found} == {k: 0 for k in range(1, 61)} | {k: 100 for k in range(101, 109)}


def test_shards_are_even_and_gapless(spark):
    texts = [*TEXTS[:-1], *["copied text " * 20] * 700, *(f"text {k} " * (k % 30) for k in range(1500))]
    rows = balanced_shards(spark, documents(spark, texts), shards=8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, slots = Counter(), {}
    for r in rows:
        assert (r["text"], r["member"]) == (texts[r["doc_id"]], r["doc_id"])
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 600 and len(sizes) == 8


def test_columns_named_in_other_case_are_replaced(spark):
    docs = documents(spark).select("doc_id", "text", F.lit("x").alias("Slot"))
    assert balanced_shards(spark, docs, shards=2).columns == ["doc_id", "text", "size", "text_crc32", "shard", "slot"]
    stored = spark.createDataFrame([(1, [], "x")], "doc_id long, ids array<int>, Text string")
    assert decode_documents(spark, stored, f"{TOKENIZERS}/byte_bpe_50k.json").columns == ["doc_id", "text"]


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    urls = {"http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "x://example.net/fr": ("example.net", "/fr", "net/", "block"),
            "http://example.net": ("example.net", "", None, "allow"), "http://anexample.com/de/?q": ("anexample.com", "/de/", None, "allow"),
            "http://www.example.com/de/a#b": ("www.example.com", "/de/a", "example.com/de/", "block"), "no scheme/net/": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://h?a/b": ("h", "", None, "allow")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = by_key(judge_urls(spark, pages, rules), "page_id")
    assert [tuple(found[k])[1:] for k in range(len(urls))] == list(urls.values())
    assert judge_urls(spark, pages, {}).where("rule is not null").count() == 0
    long = spark.createDataFrame([(1, f"http://{'a.' * 100_000}example.net/en/{'b/' * 100_000}")] * 2, "page_id long, url string")
    assert [(r["rule"], r["verdict"]) for r in judge_urls(spark, long, rules).collect()] == [("example.net/en/", "allow")] * 2


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = {k: draw.normal(0, 1, 8).round(1).tolist() for k in range(400)}
    vectors |= {k: vectors[k % 50] for k in range(400, 450)}
    odd = {450: None, 451: [], 452: [1.0, None], 453: [float("nan")] * 8, 454: [float("inf")] * 8, 460: [2.0, 2.0]}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    found = nearest_by_inner_product(spark, table, F.col("vec_id") % 10 == 0).collect()
    whole = {k: np.floor(256 * np.array([*v, *[0.0] * (8 - len(v))])) for k, v in (vectors | {451: [], 460: odd[460]}).items()}
    want = []
    for q in (k for k in whole if k % 10 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_signatures_estimate_weighted_jaccard():
    sampler, draw = WeightedSampler(4096), np.random.default_rng(2)
    terms = draw.integers(0, 1 << 63, 300, np.uint64)
    a, b = draw.integers(0, 5, (2, 300))
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    near = (sampler.signature(terms[a > 0], a[a > 0]) == sampler.signature(terms[b > 0], b[b > 0])).mean()
    assert abs(near - want) < 0.04


def test_edited_texts(spark):
    texts = [t or "" for t in TEXTS]
    found = by_key(compare_with_edits(spark, documents(spark)))
    for k, text in enumerate(texts):
        half, following = len(text) // 2, texts[(k + 1) % len(texts)]
        edited = text[:len(text) - half] + following[:half]
        assert found[k]["n_chars"] == len(text)
        assert found[k]["edited_sha256"] == __import__("hashlib").sha256(edited.encode()).hexdigest()
    assert found[3]["fingerprint"] == found[4]["fingerprint"] and found[3]["near_next"] == 1.0
    assert by_key(compare_with_edits(spark, documents(spark, ["only one"])))[0]["near_next"] == 1.0


def test_main_text(spark):
    story = "The old mill by the river was sold on Friday after a long dispute between its two owners. " * 3
    page = (f"<html><head><title>T</title><script>a('<p>no</p>')</script></head><body><nav><a href=x>Home</a></nav><article><h1>Mill &amp; river</h1>"
            f"<p>{story}<p>Second&nbsp;part\n of it.</p></article><div class='comments'><p>Nice story, thanks!</p></div><footer>&copy; Press</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<nav>x</nav>")], "page_id long, html string")
    found = by_key(extract_main_text(pages), "page_id")
    assert found[1]["text"] == f"Mill & river\n{story.strip()}\nSecond part of it."
    assert [found[k]["text"] for k in (2, 3, 5)] == ["", "", ""]
    assert [b.text for b in leaf_blocks("<ul><li>a<li>b <b>c</b>d</ul>e")] == ["a", "b cd", "e"]


@pytest.mark.parametrize("page, text", [
    ('a <svg class="icon"/>b<p>c', "a b|c"), ("a <svg/>b <svg><text>no</text></svg>c", "a b c"), ("a<math/>b", "ab"),
    ("a <svg><title/><g/></svg>b", "a b"), ("a <svg class=icon/>no</svg>b", "a b"),
    ("a<select><p>b<p>c", "a|b|c"), ("a<object data='x'><p>b", "a|b"), ("a<noscript><p>b", "a|b"),
    ("a <select><p>b <select><option>no</select>c", "a|b c"), ("a <object>no<object>no</object>no</object>b", "a b"),
    ("so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds", "so x=2 holds"),
    ("a <script>'<svg>' no</script>b<style>no", "a b"), ("a<!-- <svg> -->b<title>no</title>", "ab")])
def test_only_hidden_elements_are_left_out(page, text):
    assert "|".join(b.text for b in leaf_blocks(page)) == text


def test_language_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = jobs.document_languages(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = fit_languages(docs)
    odd = by_key(identify_languages(documents(spark, [None, "", "12 ?!", "the and of", "½ ² Ⅷ ٣"]), model))
    assert [odd[k]["lang_pred"] for k in range(5)] == ["und", "und", "und", "en", "und"]
    assert [r["doc_id"] for r in keep_identified(documents(spark, [None, "12", "the"]), model).collect()] == [2]
    nothing = fit_languages(docs.where("false"))
    assert by_key(identify_languages(documents(spark, ["the"]), nothing))[0]["lang_pred"] == "und"


def test_words_are_runs_of_letters():
    signs = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for text in ("", "word", "½² Ⅷ 12_3", "l'été, 3x² naïve_Ⅷth a½b½½c", "日本語 五 \U0001f10b x\U0001f10by", signs, signs[::-1]):
        assert letter_words(text) == ["".join(run) for letters, run in groupby(text, str.isalpha) if letters]


def test_languages_of_odd_rows(spark):
    rows = [(1, "the old house", "en")] * 3 + [(2, "das alte haus", "de")] * 3 + [
        (None, "the house", None), (3, None, "en"), (4, "", None), (5, "½² Ⅷ 12_3 !", None), (6, "alte²haus", None), (6, "alte²haus", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = fit_languages(docs)
    found = Counter((r["doc_id"], r["lang_pred"]) for r in identify_languages(docs, model).collect())
    assert found == {(1, "en"): 3, (2, "de"): 3, (None, "en"): 1, (3, "und"): 1, (4, "und"): 1, (5, "und"): 1, (6, "de"): 2}
    assert keep_identified(docs, model).count() == 9


def test_unlabelled_texts_are_kept(spark):
    import corpus_pipeline

    docs = documents(spark, [None, "", "12 ?!", "the", "日本語"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.identified(spark, docs, "").collect()) == [3, 4]


def test_toxicity_of_held_out_texts(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = jobs.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"][found["toxic"] == 0] == 0).all()
    assert found["predicted"][found["toxic"] == 1].mean() > 0.7


def test_toxic_texts_of_four_languages_are_found(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = jobs.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert found["predicted"][found["toxic"] == 1].mean() > 0.9
    assert found["predicted"][found["toxic"] == 0].mean() < 0.01


def test_only_texts_with_serious_words_are_read():
    # Sentences made up for this test.
    words, stems, doubtful = frozenset(["fool", "σας", "été²x", "дурак"]), frozenset(["blag"]), frozenset(["grum"])
    model = ToxicityModel(words, stems, doubtful)
    texts = ["a nice day", "you FOOL", None, "", "tomfool", "foolish", "²fool 3fool _fool", "l'fool—blaggard", "ΣΑΣ", "élfool été²x", "you дурак",
             "недурак", "İX", "日fool 日 fool", "kill you\nfool", "grumble", "grumble grumpy", "x\x00fool", "fool" * 3, "blag\u0301 Ⅷfool"]
    assert model._to_read(texts[:6]).tolist() == [1, 5]
    many = ToxicityModel(words | {f"other{k}" for k in range(2000)}, stems, doubtful)
    assert many._to_read(texts).tolist() == list(range(len(texts)))
    assert model.weights(texts).tolist() == many.weights(texts).tolist()
    assert np.flatnonzero(model.weights(texts)).tolist() == [1, 6, 7, 8, 9, 10, 13, 14, 16, 17, 19]
    assert model.weights([]).tolist() == []


def test_toxicity_of_odd_rows(spark):
    # Rows made up for this test: NULL and repeated ids, NULL and empty texts.
    docs = spark.createDataFrame([(None, "you fool"), (1, "you fool"), (1, "you fool"), (2, None), (3, ""), (3, "nice day")], "doc_id long, text string")
    model = ToxicityModel(frozenset(["fool"]))
    bad, fine = model.scores(["you fool", ""]).tolist()
    assert Counter(map(tuple, score_toxicity(docs, model).collect())) == {(None, bad): 1, (1, bad): 2, (2, fine): 1, (3, fine): 2}


def test_clause_grammar_weighs_context(spark):
    # Sentences made up for this test.
    model = ToxicityModel(frozenset(["fool"]), frozenset(["blag"]))
    weigh = lambda text: model.weights([text])[0]
    assert weigh("you fool") > weigh("a fool") > weigh("not a fool") > weigh("nice day") == 0
    assert weigh("he said fool") < weigh("a fool") == weigh("blaggard")
    assert weigh("i will kill you") > 0 == weigh("kill the lights")
    assert weigh("a fool, he said") == weigh("he said a fool") < weigh("a fool")
    assert weigh("you—fool") == weigh("you fool") and weigh("you:fool") == weigh("you: fool") == weigh("a fool")
    assert weigh("fool,fool/fool") == 3 * weigh("fool") and weigh("not.fool") == weigh("fool") > weigh("not-fool")
    assert weigh("not 3.5 fool") == weigh("not a fool")
    wary = ToxicityModel(doubtful=frozenset(["grum"]))
    assert wary.weights(["grumble", "grumble " + "word " * 30 + "grumpy", "grumble on, grumpy", "not grumble, a grumpy"]).tolist() == [0, 0, 2, 1.5]
    scores = by_key(score_toxicity(documents(spark, [None, "", "fool fool fool"]), model))
    assert scores[0]["score"] == scores[1]["score"] < scores[2]["score"] <= 1
    assert drop_toxic(documents(spark, [None, "fool. " * 50]), model).count() == 1
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit_toxicity(documents(spark), labels).words == frozenset()


@pytest.mark.parametrize("job", [
    jobs.document_languages, jobs.document_fingerprints, jobs.page_url_verdicts, jobs.nearest_vectors, jobs.document_shards,
    jobs.near_duplicate_documents, jobs.document_toxicity, jobs.page_main_text, jobs.packed_documents, jobs.encoded_documents])
def test_empty_and_odd_tables(spark, sf001, odd, scratch, job):
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{sf001}/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0
    found = job(spark, odd)
    table = {"page_id": "pages", "doc_id": "documents"}.get(found.columns[0])
    if table:
        whole = spark.read.parquet(f"{odd}/{table}.parquet").select(found.columns[0])
        assert found.select(found.columns[0]).distinct().count() == whole.distinct().count()


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).schema.fieldNames() == docs.columns
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.where("size(ids) = length").count() == packed.count()


def test_pipeline_on_empty_tables(spark, sf001, scratch):
    import corpus_pipeline

    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
