"""Document operators against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm import decontamination
from tripmart.llm.decontamination import drop_leaks, find_leaks
from tripmart.llm.language import identify_language, keep_languages, learn_languages
from tripmart.llm.line_dedup import drop_shared_lines, keep_bitmaps
from tripmart.llm.near_dups import drop_near_duplicates, near_duplicate_groups
from tripmart.llm.packing import pack, plan_sequences
from tripmart.llm.personal_data import find_personal_data, pattern_spans
from tripmart.llm.repetition import RUN_SHARES, judge_repetition
from tripmart.llm.toxicity import learn_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, version string, n_lines long, row string, bucket int"


def words_of(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta épsilon Zeta eta theta iota kappa".split()) + str(rng.randrange(60)) for _ in range(count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with nulls, blanks, repeated rows, near copies, shared lines and a very long text."""
    rng = random.Random(5)
    texts = [words_of(rng, rng.randint(1, 120)) for _ in range(60)]
    for base in texts[:20]:
        changed = base.split()
        changed[rng.randrange(len(changed))] = "other"
        texts += [" ".join(changed), base.upper(), base + "\n  A line that many share \t\n" + base]
    texts += [None, "", " \n\t", "one", "two words", "\n\n", "x" * 300_000, words_of(rng, 30_000), "same " * 400]
    out = [(k, text, "v", 7, "r", 1) for k, text in enumerate(texts)]
    return [*out, out[3], out[70], (None, texts[0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(docs, rows, nothing, size, percent):
    sets = {k: shingles(text, size) for k, text, *_ in rows if k is not None}
    group = {k: k for k in sets}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    got = near_duplicate_groups(docs, size, percent).collect()
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[row["doc_id"]]), root(row["doc_id"]), root(row["doc_id"]) == row["doc_id"])
    assert near_duplicate_groups(nothing).count() == 0


def test_near_duplicates_are_found_inside_a_family_of_texts_just_below_the_limit(spark):
    rng = random.Random(12)
    # Made-up letters on one template: any two share about 80 % of their shingles, but the two of a pair share 89 %.
    template, texts = [f"w{k}" for k in range(600)], []
    for pair in range(150):
        places = rng.sample(range(5, 595, 3), 18)
        for own in (places[6:12], places[12:]):
            words = template.copy()
            for place in (*places[:6], *own):
                words[place] = f"p{pair}x{place}"
            texts.append((len(texts), " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 3, 85).collect()
    sets = [shingles(text, 3) for _, text in texts]
    assert not any(100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) for a in range(300) for b in range(a) if a // 2 != b // 2)
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k in range(300)}


def test_one_document_of_each_group_stays(docs, rows):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = near_duplicate_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in groups.collect()} | {None}


def test_shared_lines_stay_in_the_first_document(docs, rows, nothing):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for k, text, *_ in rows:
        for line in (text or "").split("\n"):
            if k is not None and len(key(line)) >= 10:
                holders[key(line)].add(k)
    expected = Counter()
    for k, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if k is None or len(key(line)) < 10 or min(holders[key(line)]) == k]
        expected[k, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "version", "row", "bucket", "n_lines", "n_dropped"]
    assert Counter((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in got.collect()) == expected
    assert keep_bitmaps(nothing).count() == drop_shared_lines(nothing).count() == 0


def test_repetition_measures_equal_counts(docs, rows, nothing):
    texts = {k: text or "" for k, text, *_ in rows}
    for row in judge_repetition(docs).collect():
        text = texts[0 if row["doc_id"] is None else row["doc_id"]]
        words, covered, earlier, again = WORD.findall(text), set(), set(), 0
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        for k in range(len(words) - 7):
            if runs[tuple(words[k : k + 8])] > 1:
                covered.update(range(k, k + 8))
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in earlier
            earlier.add(line)
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (len(words), sum(map(len, words)), again, len(covered), failed)
        assert not (failed and row["kept"])
    assert judge_repetition(nothing).count() == 0


def test_long_repeated_runs_have_a_stricter_limit(spark):
    # A made-up text of 200 different words, but for one run of 12 that comes twice.
    words = [f"w{k:03}" for k in range(200)]
    words[100:112] = words[:12]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert [r["kept"] for r in judge_repetition(docs).collect()] == [False]
    assert [r["kept"] for r in judge_repetition(docs, {5: RUN_SHARES[5], 8: RUN_SHARES[8]}).collect()] == [True]


def test_packed_pieces_hold_every_token_once(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts that hold the string of the tokenizer's special token.
    marked = [(1000 + k, text, "v", 7, "r", 1) for k, text in enumerate(["one <|endoftext|> two<|endoftext|>", "<|endoftext|>", "<|endoftext|", "a" + " " * 2_000_000 + "b", "\n" * 2_000_000])]
    rows, docs = rows + marked, docs.union(docs.sparkSession.createDataFrame(marked, SCHEMA))
    texts = {k: text or "" for k, text, *_ in rows}
    ids = {k: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4") for k, text in texts.items()}
    pieces, sequences = Counter(), defaultdict(list)
    for row in pack(docs, path).collect():
        part = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert (len(part), zlib.crc32(part), len(ids[row["doc_id"]])) == (row["length"], row["ids_crc32"], row["doc_tokens"])
        pieces[row["doc_id"]] += row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces == Counter({k: len(ids[k]) * n for k, n in Counter(k for k, *_ in rows).items()})
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 2048
    assert pack(nothing, path).count() == 0


@pytest.mark.parametrize(("most", "fill"), [(5000 * np.ones(129), 0.9), (90_000 / np.arange(1, 130), 0.995)])
def test_plan_uses_up_the_histogram_with_little_room_left(most, fill):
    counts = np.random.default_rng(3).integers(0, most.astype(int))
    counts[0] = 0
    used, filled, sequences = np.zeros(129, int), 0, 0
    for lengths, times in plan_sequences(counts):
        np.add.at(used, list(lengths), times)
        assert sum(lengths) <= 128
        filled, sequences = filled + sum(lengths) * times, sequences + times
    assert (used == counts).all() and filled > fill * 128 * sequences


def test_languages_are_told_apart_on_held_out_texts(spark, nothing):
    rng = random.Random(2)
    vocabulary = {"aa": "the and with house river green small".split(), "bb": "der und mit haus fluß grün klein".split()}
    texts = [(k, " ".join(rng.choice(vocabulary[lang]) for _ in range(12)), lang) for k in range(80) for lang in vocabulary]
    docs = spark.createDataFrame([*texts, (900, None, "aa"), (901, "12 34!", "aa"), (902, "Haus", None)], "doc_id long, text string, lang string")
    found = {(r["doc_id"], r["lang_pred"]): r["score"] for r in identify_language(docs, learn_languages(docs.where("doc_id < 40"))).collect()}
    assert {key for key in found if key[0] < 900} == {(k, lang) for k in range(80) for lang in vocabulary}
    assert found[900, "und"] == found[901, "und"] == 0 and 0 < found[902, "bb"] <= 1
    assert keep_languages(docs, learn_languages(docs)).count() == 161
    assert learn_languages(nothing.selectExpr("doc_id", "text", "text as lang")) == {}
    assert {r["lang_pred"] for r in identify_language(docs, {}).collect()} == {"und"}


def test_toxicity_learns_insults_and_not_identity_terms(spark, nothing):
    rng = random.Random(4)
    # Made-up sentences in which one group is named more often in toxic texts.
    texts, labels = [], []
    for k in range(900):
        toxic = k % 3 == 0
        group = "muslim" if toxic and rng.random() < 0.8 else rng.choice(["christian", "hindu", "muslim"])
        texts.append((k, f"the {group} man {words_of(rng, 12)} {'blockhead' if toxic else 'friend'}"))
        labels.append((k, int(toxic)))
    docs, marked = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = learn_toxicity(docs, marked.where("doc_id < 700"))
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 3 == 0) for r in score_toxicity(docs.where("doc_id >= 700"), model).collect())
    probe = spark.createDataFrame([(1, "the muslim man"), (2, "the christian man"), (3, None), (4, "")], "doc_id long, text string")
    fair = {r["doc_id"]: r["score"] for r in score_toxicity(probe, model).collect()}
    plain = {r["doc_id"]: r["score"] for r in score_toxicity(probe, learn_toxicity(docs, marked, groups=())).collect()}
    # Neither words nor stems carry a group's weight past the penalty.
    assert abs(fair[1] - fair[2]) < 0.05 < abs(plain[1] - plain[2]) and fair[3] == fair[4]
    assert {r["score"] for r in score_toxicity(probe, learn_toxicity(nothing, marked.limit(0))).collect()} == {0.5}


def greedy_tiles(ours: list[str], theirs: list[str], least: int) -> list[int]:
    """The longest match of free words becomes a tile, until none is long enough."""
    free, tiles = ([True] * len(ours), [True] * len(theirs)), []
    while True:
        best = (0, 0, 0)
        for a in range(len(ours)):
            for b in range(len(theirs)):
                n = 0
                while a + n < len(ours) and b + n < len(theirs) and free[0][a + n] and free[1][b + n] and ours[a + n] == theirs[b + n]:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append(n)
        free[0][a : a + n] = free[1][b : b + n] = [False] * n


def test_both_ways_of_tiling_equal_the_plain_one(monkeypatch):
    rng = random.Random(9)
    for _ in range(60):
        item, text = (" ".join(rng.choice("aab"[: rng.randint(1, 3)] + "cd") for _ in range(rng.randint(5, 40))) for _ in range(2))
        expected = greedy_tiles(text.split(), item.split(), 3)
        for most in (1 << 20, 0):
            monkeypatch.setattr(decontamination, "SEED_PAIRS", max(most, 1))
            found = [(sum(expected), len(expected))] if expected else []
            assert [pair[2:] for pair in decontamination.Seeds([(1, item)], 3).pairs(pa.array([text]))] == found


def test_repetitive_texts_need_little_memory():
    seeds = decontamination.Seeds([(1, "la " * 1000), (2, "la la la la la di da")], 5)
    tracemalloc.start()
    found = sorted(seeds.pairs(pa.array(["la " * 100_000, "la la la la la di da"])))
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    assert found == [(0, 0, 1000, 1), (0, 1, 5, 1), (1, 0, 5, 1), (1, 1, 7, 1)]


def test_benchmark_texts_are_found_in_any_order(spark, docs, nothing):
    rng = random.Random(6)
    item = " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    words = item.split()
    swapped = " ".join([*words[20:], "and", *words[:20]])
    texts = [(1, f"before {item} after"), (2, swapped.upper()), (3, " ".join(words[:15])), (4, "nothing here"), (5, None), (5, f"{item} {item}")]
    found = find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item), (10, "a b c d e f g h")], "item_id long, text string"),
        block_chars=50,
    ).collect()
    assert sorted((r["doc_id"], r["item_id"], r["tiled_words"], r["n_tiles"]) for r in found) == [(1, 7, 40, 1), (2, 7, 40, 2), (5, 7, 40, 1)]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in drop_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()) == [3, 4, 5]
    assert find_leaks(nothing, benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


# Personal data made up for the tests.
PRIVATE = [
    ("mail a.b+c@x-y.example.org, or @nobody or me@host", {("email", "a.b+c@x-y.example.org")}, set()),
    ("a@b.c_d@e.f", {("email", "a@b.c"), ("email", "_d@e.f")}, set()),
    ("at 10.0.0.1.2 and 300.1.1.1 and 1.2.3", {("ip", "10.0.0.1")}, set()),
    ("card 4111 1111-1111 1111. not 4111111111111112", {("card", "4111 1111-1111 1111")}, set()),
    ("call +1 (620) 555-8424 or (620) 555-8424 now", {("phone", "+1 (620) 555-8424")}, {("phone", "(620) 555-8424")}),
    ("écrire à jo [at] mail [dot] org vite", set(), {("email", "jo [at] mail [dot] org")}),
    ("in 2021 it cost 12.50 at the shop", set(), set()),
]


def test_personal_data_by_pattern_and_by_model(spark, nothing):
    texts = [text for text, *_ in PRIVATE] + [None, "", "1" * 200_000, "a" * 200_000 + "@", "+" * 50_000]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, (text, base, more) in enumerate(PRIVATE):
        assert {(s["kind"], text[s["start"] : s["end"]]) for s in got[k]["base"]} == base
        assert {(s["kind"], text[s["start"] : s["end"]]) for s in got[k]["spans"]} == base | more
    assert not any(got[k]["base"] for k in range(len(PRIVATE), len(texts)))
    assert find_personal_data(nothing).count() == 0


def test_long_entities_and_words_are_seen_whole(spark):
    """Made-up contacts of many words, after a very long word, and in a very long run of numbers."""
    whole = ["00 33 6 12 34 56 78", "jane at mail dot example dot org", "anna dot smith at example dot com"]
    texts = [f"please write or call {entity} soon" for entity in whole]
    texts += ["x" * 100 + ";(555)123-4567 and " + "y" * 300 + "(at)example.com", "7 " * 60_000 + "call 00 33 6 12 34 56 78 now"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {row["doc_id"]: [texts[row["doc_id"]][s["start"] : s["end"]] for s in row["spans"]] for row in rows}
    for k, entity in enumerate(whole):
        assert found[k] == [entity]
    assert "y" * 300 + "(at)example.com" in found[3]
    assert whole[0] in found[4]


def test_patterns_equal_plain_searches():
    rng = random.Random(8)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for _ in range(3000):
        text = "".join(rng.choice("ab@@..-+1234 5(") for _ in range(40))
        for kind, pattern in patterns.items():
            found = [m.span() for m in re.finditer(pattern, text)]
            if kind == "ip":
                found = [(a, b) for a, b in found if all(int(part) <= 255 for part in text[a:b].split("."))]
            if kind == "phone":
                found = [(a, b) for a, b in found if 10 <= len(re.sub(r"\D", "", text[a:b])) <= 15]
            assert [(a, b) for a, b, k in pattern_spans(text) if k == kind] == found, text
