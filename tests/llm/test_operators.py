"""Operators on text corpora against plain loops over small made-up documents."""


import os
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import (decontamination, line_rules, packing, sharding, similarity, substrings, tokens, toxicity,
                        quality, urls)

SCHEMA = "doc_id long, text string, source string, n_words string, score string"
SPACED = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, shared passages, repeats and odd rows."""
    rng = np.random.default_rng(11)
    vocabulary = [f"{a}{b}" for a in ("ra", "Mo", "té", "лу", "x") for b in ("n", "sil", "ka.", "9", "o!")]
    prose = [" ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(1, 160, 60)]
    passage = " ".join(rng.choice(vocabulary, 40))
    words = rng.choice(vocabulary, 250)
    near = [" ".join(w if i % 61 else f"edit{k}" for i, w in enumerate(words)) for k in range(6)]
    return [*prose, *near, prose[7], prose[7], prose[3] + "\n" + passage, passage + " end", f"start {passage}",
            None, "", "  \n\t ", "one", "a b c d", "a b c d e", "a  b\nb c\td e", "tail ", "\x1cодин\x1d two",
            "word " * 400, ("line of text here.\n" * 30), "x" * 5000, "# | * menu | home | about", prose[1].upper()]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, f"s{i % 3}" if i % 7 else None, "clash", None) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def tokenizer():
    def path(name):
        return os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_whole_text_encoding(docs, rows, tokenizer, name):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer(name))
    expected = {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}
    found = by_id(tokens.count_tokens(docs, tokenizer(name), limit=100))
    assert {i: r["n_tokens"] for i, r in found.items()} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in found.values())
    small = docs.select("doc_id", tokens.token_count(F.col("text"), tokenizer(name), 60, 8).alias("n"))
    assert {i: r["n"] for i, r in by_id(small).items()} == expected


def test_packing_is_gapless_and_returns_every_token(docs, rows, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json"), length=64).collect()
    texts = {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in rows}
    held, found = Counter(), {i: {} for i in texts}
    for p in pieces:
        found[p["doc_id"]][p["start"]] = np.frombuffer(bytes(p["ids"]), "<u4").tolist()
        assert len(found[p["doc_id"]][p["start"]]) == p["length"] and p["doc_tokens"] == len(texts[p["doc_id"]])
        held.update((p["sequence_id"], p["offset"] + k) for k in range(p["length"]))
    assert {i: [t for s in sorted(v) for t in v[s]] for i, v in found.items()} == texts
    total = sum(map(len, texts.values()))
    assert held == Counter({(k // 64, k % 64): 1 for k in range(total)})


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 200])
def test_benchmark_windows_are_found_with_their_places(spark, docs, rows, block_bytes):
    texts = dict((i, t) for i, t, *_ in rows)
    items = [("b", texts[0]), ("a", "A, b... C d"), ("c", texts[10].upper()), (None, "one"), ("d", None), ("e", "?!"), ("a", "zz")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = []
    for item, text in items:
        w = word.findall((text or "").translate(LOWER))
        windows += [(item, w[i:i + 10]) for i in range(max(1, len(w) - 9))] if w else []
    assert len(list(decontamination.benchmark_blocks(benchmark, block_bytes))) > (1 if block_bytes == 200 else 0)
    found = by_id(decontamination.find_contamination(docs, benchmark, block_bytes=block_bytes))
    for i, text in texts.items():
        w, hit, ids = word.findall((text or "").translate(LOWER)), set(), set()
        for item, run in windows:
            for k in range(len(w) - len(run) + 1):
                if w[k:k + len(run)] == run:
                    hit.update(range(k, k + len(run)))
                    ids |= {item} - {None}
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(ids)), i
        inside = [x for s in found[i]["spans"] for x in word.findall(text[s["start"]:s["end"]].translate(LOWER))]
        assert inside == [w[k] for k in sorted(hit)]
    assert sum(r["n_hit"] > 0 for r in found.values()) > 3
    kept = decontamination.drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert kept.columns == docs.columns and set(by_id(kept)) == {i for i, r in found.items() if not r["n_hit"]}
    assert by_id(decontamination.find_contamination(docs, benchmark.limit(0)))[0]["n_hit"] == 0


@pytest.mark.parametrize("tile_weight", [1 << 21, 4000])
def test_alike_groups_equal_all_pairs(docs, rows, tile_weight):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(SPACED, (text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root, n_links, pairs = {i: i for i in sets}, Counter(), set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                n_links.update((a, b))
                pairs |= {frozenset((frozenset(sets[a]), frozenset(sets[b])))} if sets[a] != sets[b] else set()
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = by_id(similarity.alike_groups(docs, tile_weight))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len(set(root.values())) < len(root) - 5
    assert {i: r["n_links"] for i, r in found.items()} == {i: n_links[i] for i in sets} and max(n_links.values()) >= 5
    of = {r["set_id"]: frozenset(sets[i]) for i, r in found.items()}
    links = [frozenset((of[r["set_id"]], of[r["other_set_id"]])) for r in similarity.alike_links(docs, tile_weight).collect()]
    assert len(links) == len(pairs) and set(links) == pairs
    if tile_weight > 4000:
        kept = similarity.keep_one_of_each_group(docs)
        assert kept.columns == docs.columns and set(by_id(kept)) == set(root.values())


@pytest.mark.parametrize("group_suffixes", [20_000, 2])
def test_repeated_passages_go_but_for_the_first(docs, rows, group_suffixes):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        w = re.findall(SPACED, text or "")
        gone = set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        expected[i] = len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]
    left = substrings.remove_repeats(docs, group_suffixes)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], re.findall(SPACED, r["text"] or "")) for r in left.collect()}
    assert found == expected and sum(e[1] for e in expected.values()) > 300


@pytest.mark.parametrize("map_bits", [1 << 16, 64])
def test_every_pair_of_a_tile_is_compared_once(monkeypatch, map_bits):
    monkeypatch.setattr(similarity, "MAP_BITS", map_bits)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    sets = [np.unique(np.r_[base[rng.random(300) < keep], rng.integers(0, 2**63, 9, dtype=np.uint64)])
            for keep in rng.uniform(0.8, 1, 40)]
    sides = np.arange(40) % 3 == 0
    alike = {(a, b) for a in range(40) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    for within in (True, False):
        found = [(max(i, j), min(i, j)) for i, others in similarity.tile_links(sets, sides, within) for j in others.tolist()]
        expected = {(a, b) for a, b in alike if within or sides[a] != sides[b]}
        assert len(found) == len(expected) and set(found) == expected and 40 < len(expected) < 780


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("h"), F.lit("x").alias("text"))
    wanted = rows.where("id % 10 = 0").select("h")
    kept = similarity.probably_in(rows, "h", wanted)
    ids = {r["id"] for r in kept.collect()}
    assert kept.columns == rows.columns and set(range(0, 20_000, 10)) <= ids and len(ids) < 2_020
    assert similarity.probably_in(rows, "h", wanted.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " more"), (2, None)], "doc_id long, text string")
    left = sorted((r["doc_id"] or 0, r["n_removed"]) for r in substrings.remove_repeats(docs).collect())
    assert left == [(0, 0), (1, 30), (1, 30), (2, 0)]
    found = similarity.alike_groups(docs).where("doc_id = 1").collect()
    assert [(r["component_id"], r["n_links"]) for r in found] == [(1, 1), (1, 1)]


def test_line_rules_count_words_lines_and_repeats(docs, rows):
    found = by_id(line_rules.judge_lines(docs))
    for i, text, *_ in rows:
        w = re.findall(SPACED, text or "")
        lines = [x for x in (text or "").split("\n") if re.search(SPACED, x)]
        runs = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                    len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == expected, i
        assert not (r["kept"] and r["base_failed"])


def test_lines_that_are_no_text_are_removed(spark):
    sentence = "The river was calm and the boats lay still in the evening light of the harbour. "
    good, bad = (sentence * 2).strip(), "home | news | sport | weather | contact | about | help"
    docs = spark.createDataFrame([(1, "\n".join([good] * 2 + [bad])), (2, "\n".join([good] + [bad] * 9))], "doc_id long, text string")
    found = by_id(line_rules.judge_lines(docs))
    assert found[1]["cleaned"] == f"{good}\n{good}" and found[1]["lost"] < 0.3 < found[2]["lost"] and not found[2]["kept"]


@pytest.mark.parametrize("line", [
    "यह एक साधारण वाक्य है जो नदी और पहाड़ के बारे में बताता है।",
    "هل تعرف كيف وصل الناس إلى هذا الوادي قبل زمن طويل؟",
    "وہ لوگ ہر صبح بازار جاتے ہیں اور شام کو واپس آتے ہیں۔",
    "这条 河 从 北方 的 山 里 流 出来 ， 经过 许多 村庄 。",
    "แม่น้ำ สาย นี้ ไหล ผ่าน หมู่บ้าน หลาย แห่ง ก่อน ถึง ทะเล",
    "They walked along the river until the evening came.",
])
def test_prose_of_other_scripts_keeps_its_lines(spark, line):
    text = "\n".join(f"{line[:5]}{chr(ord(line[0]) + i)}{chr(ord(line[0]) + i + 1)} {line}" for i in range(12))
    judged = line_rules.judge_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert judged["lost"] == 0 and judged["cleaned"] == text


def test_shards_are_even_and_keep_the_mixture(spark, docs, rows):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    dealt = sharding.mixed_shards(many, 8).join(many, "doc_id").groupBy("shard", "source").count().collect()
    for source in {r["source"] for r in dealt}:
        counts = [r["count"] for r in dealt if r["source"] == source]
        assert len(counts) == 8 and max(counts) - min(counts) <= 3
    found = sharding.mixed_shards(docs, 8).collect()
    slots = {k: sorted(r["slot"] for r in found if r["shard"] == k) for k in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} <= {len(rows) // 8, len(rows) // 8 + 1}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}


def test_urls_follow_rules_then_templates(spark):
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.com/ads/"), ("allow", "example.com/news/"))
    made_up = [f"http://a.example.com/ads/{i}" for i in range(30)] + [f"http://a.example.com/news/{i}" for i in range(30)]
    odd = ["HTTPS://WWW.Example.ORG/es/1?x#y", "http://b.org", "http://notexample.com/ads/1", "nothing", None, "http://x?q=/es/",
           "http://a.example.com/other/7"]
    pages = spark.createDataFrame(list(enumerate(made_up + odd)), "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(pages, rules).collect()}
    assert len(found) == 67 and {found[i]["verdict"] for i in range(30)} == {"block"} and found[30]["verdict"] == "allow"
    assert [tuple(found[60 + i][c] for c in ("host", "path", "rule")) for i in range(6)] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("b.org", "", None), ("notexample.com", "/ads/1", None),
        ("", "", None), ("", "", None), ("x", "", None)]
    assert found[0]["template"] == "/ads/*" and found[0]["share"] > 0.6 > found[30]["share"]


def test_deep_and_crowded_branches_are_told_apart(spark):
    rules = (("block", "deep.com/a/b/c/bad/x"), ("allow", "deep.com/a/b/c/good/x"), ("block", "wide.com/ads/x"), ("allow", "wide.com/s"))
    made_up = [f"http://deep.com/a/b/c/{kind}/x{i}" for i in range(30) for kind in ("bad", "good")]
    made_up += [f"http://wide.com/ads/x{i}" for i in range(30)] + [f"http://wide.com/s{a}{b}/x" for a in "abcdefgh" for b in "klmnopqr"]
    asked = ["http://deep.com/a/b/c/bad/y", "http://deep.com/a/b/c/good/y", "http://wide.com/ads/y", "http://wide.com/other/y"]
    pages = spark.createDataFrame(list(enumerate(asked + made_up)), "page_id long, url string")
    found = urls.judge_urls(pages, rules).where("page_id < 4").orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["block", "allow", "block", "allow"]


def test_models_tell_held_out_documents(spark):
    # Invented words; "grumbak" and its forms stand for insults, marked-up words for junk.
    rng = np.random.default_rng(2)
    plain = [f"{a}{b}" for a in ("ra", "mo", "te", "lu", "si", "po") for b in ("n", "sil", "ka", "ro", "ve")]
    rows = []
    for i in range(400):
        words = rng.choice(plain, 80).tolist()
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            for k in rng.integers(0, 80, 4):
                words[k] = "grumbak" + str(rng.choice(["", "ken", "os"]))
        if not good:
            words = [w + "&&&" for w in words]
        rows.append((i, " ".join(words), toxic, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    labels = docs.where("doc_id < 300").select("doc_id", "toxic", "quality")
    field, near = toxicity.train_toxicity(docs, labels), quality.train_quality(docs, labels)
    scored = docs.select("*", toxicity.toxicity(F.col("text"), field).alias("t"), quality.quality_score(F.col("text"), near).alias("q"))
    for r in scored.where("doc_id >= 300").collect():
        assert (r["t"]["score"] >= 0.3) == r["toxic"] and (r["q"] >= 0.5) == r["quality"]
        assert {r["text"][s["start"]:s["end"]][:7] for s in r["t"]["spans"]} == ({"grumbak"} if r["toxic"] else set())
    assert toxicity.drop_toxic(docs, field).columns == docs.columns
    insults = ["grumbak", "grumbakos", "grumbakken"] * 3
    joined = [*(mark.join(insults) for mark in (" ", ",", "-", "_", "/", "", "...")), *("".join(plain[:n]) for n in (5, 30))]
    rows = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string").orderBy("doc_id")
    found = [r[0] for r in rows.select(toxicity.toxicity(F.col("text"), field)).collect()]
    assert [r["score"] >= 0.3 for r in found] == [True] * 7 + [False] * 2
    assert all(joined[5][s["start"]:s["end"]].startswith("grumb") for s in found[5]["spans"]) and len(found[5]["spans"]) >= 9
    none = labels.limit(0)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 50_000)], "doc_id long, text string")
    for f, n in ((field, near), (toxicity.train_toxicity(docs, none), quality.train_quality(docs, none))):
        out = odd.select(toxicity.toxicity(F.col("text"), f)["score"].alias("t"), quality.quality_score(F.col("text"), n).alias("q"))
        assert all(0 <= r["t"] < 0.3 and 0 <= r["q"] <= 1 for r in out.collect())


def test_long_words_count_to_their_end():
    reader = quality.Shapes({"a+": 1, "0+": 2, "!": 3})
    assert reader.counts("x" * 64 + "7" * 64 + "!!").tolist() == [0, 1, 1, 1, 0]
    assert reader.counts("x" * 64 + " !").tolist() == [0, 1, 0, 1, 0]


def test_words_are_runs_of_letters_or_pieces_of_long_ones():
    text = "Well,this-is नदी 12. " + "ab" * 15 + " 河流很长"
    words = list(toxicity.words_of(text))
    assert words[:5] == ["Well", "this", "is", "नदी", "12"]
    assert words[5:] == [("ab" * 15)[i:i + 6] for i in range(30)] + ["河流很长", "流很长", "很长", "长"]
    assert [text[a:b] for a, b in toxicity.places_of(text)] == words


def test_insults_in_a_script_without_blanks_are_found():
    # "坏蛋" stands for an insult; the other characters are dealt at random.
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("山水河流村庄太阳月亮花草树木天地"), 60)) for _ in range(60)]
    texts = [t[:20] + "坏蛋" + t[20:] if i % 2 else t for i, t in enumerate(texts)]
    field = toxicity.train_field(texts[:40], np.array([0, 1] * 20), np.ones(40))
    tagger = toxicity.Tagger(field)
    totals = [sum(p for _, p in tagger.tag(toxicity.words_of(t))) for t in texts[40:]]
    assert min(totals[1::2]) > max(totals[::2])


def test_late_words_of_long_documents_train_the_field():
    # Invented words; "grumbak" and "zorvik" stand for insults.
    plain = ["so it went on and on"] * 3
    toxic = " ".join([*["grumbak", *plain] * 8, *["zorvik", *plain] * 24])
    field = toxicity.train_field([toxic, " ".join(plain * 30)] * 20, np.array([1, 0] * 20), np.ones(40))
    assert field.weights["grumbak$"] > 0.5 and field.weights["zorvik$"] > 0.5


def test_marginals_equal_the_sum_over_all_taggings():
    field = toxicity.Field({"bad$": 2.0, "odd$": 0.7}, -1.5, np.array([[0.4, -0.3], [-0.6, 0.9]]), (1.0, 0.0))
    words = ["so", "bad", "and", "then", "odd", "bad", "end"]
    emit = [field.bias + field.weights.get(w + "$", 0) for w in words]
    total, on = 0.0, np.zeros(len(words))
    for code in range(2 ** len(words)):
        y = [code >> i & 1 for i in range(len(words))]
        weight = np.exp(sum(e * v for e, v in zip(emit, y)) + sum(field.steps[a, b] for a, b in zip(y, y[1:])))
        total, on = total + weight, on + weight * np.array(y)
    tagged = toxicity.Tagger(field).tag(words)
    assert [i for i, _ in tagged] == [1, 4, 5]
    assert np.allclose([p for _, p in tagged], (on / total)[[1, 4, 5]])


def test_empty_tables_give_empty_results(spark, docs, tokenizer):
    none = docs.limit(0)
    assert packing.pack(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert similarity.alike_groups(none).count() == substrings.remove_repeats(none).count() == 0
    assert sharding.mixed_shards(none).count() == line_rules.judge_lines(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(pages, [("allow", "org/")]).count() == 0


