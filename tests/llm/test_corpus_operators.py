"""Each operator against a plain version on small, odd rows."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import benchmark_leaks as leaks
from paddock.llm import learned, mixing, near_lines, quality, sharding, simhash, toxicity
from paddock.llm.components import connected_components
from paddock.llm.exact_copies import exact_copies
from paddock.llm.licences import licence_scan
from paddock.llm.repeated_passages import repeated_passages

PROSE = (
    "The river rose slowly over the fields while the farmers moved their tools to the barn and counted the sheep. "
    "Nobody in the village could remember a wetter spring, and the old bridge had begun to lean towards the mill."
)
# Made-up rows: null, empty, copies, near copies, long runs and non-ASCII text.
TEXTS = [
    None, "", " ", "a", PROSE, PROSE.upper(), PROSE, PROSE.replace("sheep", "goats"), "x" * 450, "ab" * 200 + PROSE,
    "Élan vital, ÉLAN VITAL " * 12, "Licensed under the MIT License. " * 3 + PROSE, "CC BY NC; Apache License, Version 2.0\n" + PROSE[:120], "KK İ license " + "é" * 130,
    "\n".join(f"This is line number {i} of a made-up list" for i in (1, 2, 3, 3)), "This is line numbr 1 of a made-up list\nshort",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with other columns named like the operators' own."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "size", 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, size int, id string").repartition(3)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def low(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_exact_copies(docs):
    found = by_id(exact_copies(docs))
    for i, t in enumerate(TEXTS):
        same = [j for j, u in enumerate(TEXTS) if low(u) == low(t)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), max(same) == i)
        assert found[i].digest == hashlib.sha256(low(t).encode()).hexdigest()


def test_copies_are_told_apart_when_digests_clash(docs):
    found = by_id(exact_copies(docs, digest=lambda text: F.substring(text, 1, 3)))
    for i, t in enumerate(TEXTS):
        same = [j for j, u in enumerate(TEXTS) if low(u) == low(t)]
        assert (found[i].keep_id, found[i].group_size) == (max(same), len(same))


def test_licences(docs):
    found = by_id(licence_scan(docs))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
        places = [(k, name) for p, name in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({n for _, n in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), seed=42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(marks):
    """Smallest id reachable over links of at most three bits."""
    label = {i: i for i in marks}
    while True:
        new = {i: min(label[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
        if new == label:
            return label
        label = new


def test_simhash(docs):
    marks = {i: brute_fingerprint(t) for i, t in enumerate(TEXTS)}
    groups = brute_groups(marks)
    for i, r in by_id(simhash.near_duplicates(docs)).items():
        assert (r.fingerprint % (1 << 64), r.component_id) == (marks[i], groups[i])


def test_close_fingerprints_are_paired_once(spark):
    base = [0x0123456789ABCDEF, 0, -1]
    marks = {b ^ (1 << i) ^ (1 << j) for b in base for i in range(0, 62, 7) for j in range(0, 62, 9)} | set(base)
    frame = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    pairs = Counter((r.a, r.b) for r in simhash.close_pairs(frame).collect())
    assert pairs == Counter((a, b) for a in marks for b in marks if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    labels = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert labels == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_repeated_passages(docs):
    seen, length = set(), 100
    found = by_id(repeated_passages(docs))
    for i, t in enumerate(TEXTS):
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - length + 1):
            if raw[k : k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(raw[k : k + length])
        runs = sum(k - 1 not in gone for k in gone)
        left = hashlib.sha256(bytes(b for k, b in enumerate(raw) if k not in gone)).hexdigest()
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (len(raw), len(gone), runs, left), i


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_against_the_full_table():
    words = ["", "a", "abc", "abd", "bc", "xabc", "kitten", "sitting", "kittens", "ktten", "aaaa", "aaaaaa", "abab", "baba"]
    for a in words:
        for b in words:
            for k in range(4):
                assert near_lines.within(a, b, k) == (distance(a, b) <= k)


def test_letter_signs_move_two_bits_an_edit():
    rng = random.Random(4)
    letters = "abcxyz É漢😀"
    for _ in range(300):
        line = "".join(rng.choices(letters, k=rng.randint(1, 12)))
        at, new = rng.randrange(len(line)), rng.choice(letters)
        for edited in (line[:at] + line[at + 1 :], line[:at] + new + line[at:], line[:at] + new + line[at + 1 :]):
            before, after = near_lines.letter_signs(f"{line}\n{edited}").tolist()
            assert min(before, after) >= 0 and (before ^ after).bit_count() <= 2
    assert near_lines.letter_signs("").tolist() == [0] and near_lines.letter_signs("\n\n").tolist() == [0, 0, 0]


def test_near_lines(docs):
    lines = [(i, n, s.strip(" ")) for i, t in enumerate(TEXTS) for n, s in enumerate((t or "").split("\n"))]
    filled = [x for x in lines if x[2]]
    first = {}
    for i, n, s in filled:
        first.setdefault(s, (i, n))
    links = {s: [u for u in first if u != s and min(len(s), len(u)) > 2 and distance(s, u) <= 2] if len(s) < 80 else [] for s in first}
    for r in near_lines.near_lines(docs).collect():
        own = [(n, s) for i, n, s in filled if i == r.doc_id]
        copies = [n for n, s in own if first[s] != (r.doc_id, n)]
        near = [n for n, s in own if any(first[u] < first[s] for u in links[s])]
        assert (r.n_lines, r.n_copies, r.n_links) == (sum(i == r.doc_id for i, _, _ in lines), len(copies), sum(len(links[s]) for _, s in own))
        assert r.dropped_lines == sorted({*copies, *near}) and r.n_near == len({*near} - {*copies})


def test_short_lines_repeat_too(spark):
    docs = spark.createDataFrame([(1, "Home\nOK\n\nNo\n\r\nAbout us"), (2, "About is\nOK\n\n\r\nHome\nHomes"), (3, "abc\nac\nabcde")], "doc_id long, text string")
    found = {r.doc_id: (r.n_copies, r.n_near, r.n_links, r.dropped_lines) for r in near_lines.near_lines(docs).collect()}
    assert found == {1: (0, 0, 2, []), 2: (2, 2, 3, [0, 1, 4, 5]), 3: (0, 1, 2, [2])}


def test_near_lines_name_the_lines_they_belong_to(spark):
    docs = spark.createDataFrame([(1, "Contact us\nHome"), (2, "Home\nContact us!"), (3, "Contact us!\nElsewhere")], "doc_id long, text string")
    places, pairs = near_lines.linked_lines(docs)
    assert sorted(map(tuple, places.collect())) == [(1, 0, 1, 0), (1, 1, 1, 1), (2, 0, 1, 1), (2, 1, 2, 1), (3, 0, 2, 1), (3, 1, 3, 1)]
    assert list(map(tuple, pairs.collect())) == [(1, 0, "Contact us", 2, 1, "Contact us!")]


def test_lines_within_two_edits_always_meet(spark):
    rng = random.Random(5)
    base = "Made-up line? It holds_ letters ~ and 12345 digits, é too"
    texts = [base]
    for _ in range(60):
        line = list(base)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "_", "?", "x", "\U0001f600"])
        texts.append("".join(line).strip(" "))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: len({u for u in texts if u != t and distance(t, u) <= 2}) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_links for r in near_lines.near_lines(docs).collect()} == expected


def test_benchmark_leaks(spark):
    # Made-up questions and documents.
    question = "Every morning Anna rides 12 km to the market and sells 30 eggs. How many km does Anna ride in 5 days?"
    other = question.replace("Anna", "Bela").replace("12", "17").replace("30", "44")
    mixed_up = "Every morning Anna rides 12 km to the market and sells 30 eggs. How many km does Omar ride in 5 days?"
    texts = [question, f"{PROSE} {other} {PROSE}", f"{PROSE} {mixed_up}", PROSE, None, "", question[:40]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, question, "x"), (2, None, "x"), (3, "Too short", "x")], "item_id int, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in leaks.benchmark_leaks(docs, items).collect()}
    assert found == {(0, 1): False, (1, 1): True}


def test_leaks_with_other_names_or_in_another_case():
    # Made-up questions.
    short = "Tom has 5 apples. Anna gives him 3 more. Tom eats 2. How many apples does Tom have left?"
    assert leaks.agreement(PROSE + " " + short.replace("Tom", "Omar").replace("Anna", "Bela"), short) == (1.0, True)
    question = "Every morning Anna rides 12 km to the market and sells 30 eggs. How many km does Anna ride in 5 days?"
    for copy in (question.upper(), question.lower(), question):
        assert leaks.agreement(f"{PROSE} {copy} {PROSE}", question) == (1.0, False)
    assert leaks.agreement(question.upper().replace("12", "17"), question) == (1.0, True)
    assert leaks.agreement(PROSE.upper(), "Which Of The Two Old Bridges Fell")[0] == 0


def test_a_broken_slot_costs_only_its_windows():
    # Made-up questions.
    tail = " The rest of the story is told in plain words that go on for quite a while, so that a single number hardly matters to it."
    equal = "A box holds 5 red balls and a bag that hangs on the wall holds 5 blue ones." + tail
    share, changed = leaks.agreement(equal.replace("5 blue", "7 blue"), equal)
    assert 0.8 <= share < 1 and changed
    two = "Every box holds 3 red balls and 5 blue ones, how many balls are in all of the boxes?"
    assert leaks.agreement(two.replace("3", "4").replace("5", "4"), two) == (1.0, True)


def test_benchmark_items_may_share_an_id_or_have_none(spark):
    # Made-up questions.
    questions = ["How many legs do seven spiders have?", "Which river runs through the old town?", "Who counted the sheep before the flood?"]
    docs = spark.createDataFrame(list(enumerate(questions)), "doc_id long, text string")
    items = spark.createDataFrame([(1, questions[0]), (1, questions[1]), (None, questions[2]), (1, questions[0]), (2, questions[0])], "item_id int, text string")
    found = Counter((r.doc_id, r.item_id) for r in leaks.benchmark_leaks(docs, items).collect())
    assert found == Counter([(0, 1), (0, 2), (1, 1), (2, None)])


def test_water_filling_keeps_caps_and_shares_the_rest(spark):
    sources = spark.createDataFrame([("a", 5, 10), ("b", 2, 100), ("c", 1, 400), ("d", 5, 0)], "source string, weight int, source_size long")
    targets = {r.source: r.target for r in mixing.fill_to_caps(sources, 510.0, 3).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 300.0, "c": 180.0, "d": 0.0})


def test_mix_comes_near_its_targets(spark):
    rows = [(i, f"s{i % 7}" if i % 7 else None, " ".join(["w"] * (i % 50 if i != 700 else 3000))) for i in range(2000)]
    sized = mixing.sized(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    picked = mixing.repetitions(sized, mixing.cyclic_weights(sized))
    first, again = picked.collect(), picked.collect()
    assert sorted(first) == sorted(again) and len(first) == len(rows)
    taken, target = Counter(), {}
    for r in first:
        taken[r.source] += r.size * r.repetitions
        target[r.source] = r.target
        assert 0 <= r.repetitions <= 3
    for s in target:
        assert abs(taken[s] - target[s]) <= 60
    assert sum(target.values()) == pytest.approx(sum(r.size for r in first))


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    # One text makes a third of all rows; it is divided, lesser groups are not.
    rows = [(i, PROSE if i % 3 == 0 else "z" * (i % 90) if i % 2 else f"é{i // 4}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.with_slots(sharding.kd_shards(sharding.measured(docs), ["size", "density"], 8)).collect()
    sizes, slots = Counter(), {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(rows) and sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_classifiers_on_held_out_rows(spark):
    # Made-up labels: shouted texts are poor, texts with "dimwit" are toxic.
    rows, labels = [], []
    for i in range(600):
        poor, toxic = i % 4 == 0, i % 3 == 0
        text = f"{PROSE[i % 40:]} word{i} women " + ("dimwit " if toxic else "")
        rows.append((i, text.upper() if poor else text))
        labels.append((i, None if i % 50 == 0 else int(not poor), int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for build, label in ((quality.quality_of, "quality"), (toxicity.toxicity_of, "toxic")):
        scored = docs.select("doc_id", build(docs, marks)(F.col("text")).alias("s"), learned.held_out(F.col("doc_id")).alias("h"))
        assert scored.where("s between 0 and 1").count() == 602
        right = scored.where("h").join(marks, "doc_id").where(f"(s >= 0.5) = ({label} = 1)").count()
        assert right >= 0.97 * scored.where("h").join(marks, "doc_id").where(f"{label} is not null").count()


def test_swapping_identity_terms_hardly_changes_a_score():
    texts = [f"women said {w} today" for w in ("rain", "snow", "wind", "sun")] * 20 + [f"men are scum {w}" for w in ("rain", "snow", "wind", "sun")] * 5
    labels = [float("women" in t) for t in texts]
    import numpy as np

    plain, fair = (toxicity.scorer(toxicity.fit(texts, np.array(labels), alike=a)) for a in (0.0, 4.0))
    gap = lambda score: abs(score("women said rain today") - score("men said rain today"))
    assert gap(fair) < gap(plain)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id int, text string")
    sized = mixing.sized(docs)
    for frame in (
        exact_copies(docs), licence_scan(docs), simhash.near_duplicates(docs), repeated_passages(docs), near_lines.near_lines(docs), leaks.benchmark_leaks(docs, items),
        mixing.repetitions(sized, mixing.cyclic_weights(sized)), sharding.with_slots(sharding.kd_shards(sharding.measured(docs), ["size"], 8)),
        docs.select(quality.quality_of(docs, labels)(F.col("text"))), docs.select(toxicity.toxicity_of(docs, labels)(F.col("text"))),
    ):
        assert frame.collect() == []


def test_repeated_rows_keep_their_licences(spark):
    text = "Licensed under the MIT License."
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [(r.n_base, r.first_word, r.base_labels) for r in licence_scan(docs).collect()] == [(1, 1, "mit")] * 3
