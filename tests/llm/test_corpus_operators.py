"""Each corpus operator against a brute-force version or an exact round trip, on small made-up rows with odd cases."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from debtcast.llm import mixing, near_duplicates, neighbours, outliers, packing, repeated_passages, revisits, surrogates, token_counts, toxicity

WORDS = [a + b for a in ("ba", "do", "ke", "lu", "mi", "no") for b in ("ra", "sen", "tik", "vo", "x", "zem")]


def text(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Copies, near copies, a shared passage, repeated rows, nulls, empty and long texts; a clashing column name."""
    base, passage = text(1, 120), text(2, 90)
    near = base.split()
    near[60] = "changed"
    rows = [(i, text(100 + i, 80), "en", "a") for i in range(20)]
    rows += [(20, base, "en", "a"), (21, base, "en", None), (22, " ".join(near), "en", "b")]
    rows += [(23, text(3, 30) + " " + passage + " " + text(4, 20), "de", "b"), (24, passage + "\n" + text(5, 40), None, "b")]
    rows += [(25, None, "en", "a"), (26, "", None, None), (27, " \n\t", "en", "b"), (28, "Ä é 漢字 x", "fr", "b"), (29, text(6, 6000), "en", "c")]
    rows += [(30, "same line here\n" * 30, "en", "c"), (30, "same line here\n" * 30, "en", "c"), (None, text(7, 70), "en", "a")]
    return [(*r, 7) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), "doc_id long, text string, lang string, source string, score int").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_passages_match_brute_force(docs, empty):
    count: dict[bytes, int] = defaultdict(int)
    texts = [(r[0], (r[1] or "").encode()) for r in odd_documents()]
    for _, raw in texts:
        for i in range(len(raw) - 399):
            count[raw[i : i + 400]] += 1
    expected = []
    for doc_id, raw in texts:
        gone = {j for i in range(len(raw) - 399) if count[raw[i : i + 400]] > 1 for j in range(i, i + 400)}
        expected.append((doc_id, bytes(b for i, b in enumerate(raw) if i not in gone)))
    found = [(r.doc_id, bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(docs, 400).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert repeated_passages.remove_repeated_passages(empty, 400).count() == 0


def test_runs_around_a_common_passage_are_sorted_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PER_GROUP", 8)
    sizes = []
    grouped = repeated_passages.grouped_runs

    def watched(kinds, length):
        ready, whole = grouped(kinds, length)
        sizes.extend(r["count"] for r in ready.groupBy("key").count().collect())
        return ready, whole

    monkeypatch.setattr(repeated_passages, "grouped_runs", watched)
    passage = text(2, 200)
    # Every third text ends within the passage, each at another place.
    texts = [f"{text(i, 60)} {passage[: 500 + 3 * i if i % 3 == 0 else None]} {text(i + 500, 60)}" for i in range(60)]
    count = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_passages.remove_repeated_passages(table, 400).collect():
        t = texts[r.doc_id]
        gone = {j for i in range(len(t) - 399) if count[t[i : i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(r.kept).decode() == "".join(c for i, c in enumerate(t) if i not in gone)
    assert max(sizes, default=0) <= 8


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for doc_id, value, *_ in odd_documents():
        words = (value or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for r in near_duplicates.near_duplicates(docs, 4, 80).collect():
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == group.get(r.doc_id)
    assert near_duplicates.near_duplicates(empty, 4, 80).count() == 0


def test_a_large_group_around_the_threshold_is_linked_like_by_brute_force(spark, monkeypatch):
    r = random.Random(0)
    origin = [f"w{i}" for i in range(150)]

    def changed(words: list[str], n: int, kind: str) -> list[str]:
        """``n`` words replaced by new ones, or left out."""
        gone = set(r.sample(range(len(words)), n))
        return [w if i not in gone else f"n{r.random()}" for i, w in enumerate(words) if i not in gone or kind == "replace"]

    texts = [origin] + [changed(origin, r.randint(1, 9), r.choice(["replace", "drop"])) for _ in range(240)]
    # Copies of copies, which are often similar to each other only.
    texts += [changed(texts[i], r.randint(1, 3), "replace") for i in range(1, 120)]
    sets = [{tuple(t[i : i + 4]) for i in range(len(t) - 3)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert len(set(group)) > 20
    met = []
    alike = near_duplicates.alike_apart_from_hub

    def watched(*args):
        pairs = alike(*args)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "alike_apart_from_hub", watched)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(table, 4, 80).collect()} == dict(enumerate(group))
    # The group has 64,620 pairs; only a small part of them meets.
    assert 0 < met[0] < 64_620 / 20


def test_posterior_keeps_what_may_be_similar():
    fewest = near_duplicates.fewest_matches(0.8)
    assert fewest == sorted(fewest) and 0 < fewest[0] < 0.8 * near_duplicates.BATCH


def test_neighbours_recall_and_order(spark):
    r = np.random.RandomState(0)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(r.normal(size=(1200, 24)))]
    rows[7] = (7, rows[5][1])
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for x in sorted(neighbours.nearest_neighbours(table, table.where("vec_id % 20 in (0, 5)"), 10).collect(), key=lambda x: x["rank"]):
        found[x.query_id].append((x.vec_id, x.score))
    all_vectors = np.array([v for _, v in rows])
    hits = 0
    for q, near in found.items():
        scores = all_vectors @ all_vectors[q]
        scores[q] = -np.inf
        assert near == sorted(near, key=lambda n: (-n[1], n[0])) and all(abs(scores[i] - s) < 1e-9 for i, s in near)
        hits += len({i for i, _ in near} & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 120 and hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), table, 10).count() == 0


def test_a_block_of_queries_keeps_only_its_best_answers_over_all_lists():
    vectors = np.random.RandomState(5).normal(size=(600, 32))
    norm = np.sqrt((vectors**2).sum(1).max())
    centres = neighbours.level(vectors[:12], norm)
    block = neighbours.QueryBlock(centres, neighbours.rotation(33), norm, probes=12, k=4)
    block.ask(np.arange(3), vectors[:3])
    for number in range(12):
        block.search(number, np.arange(number, 600, 12), vectors[number::12])
    answers = block.answers().to_pydict()
    assert answers["query_rep"] == [0] * 4 + [1] * 4 + [2] * 4
    assert answers["rep"] == [int(i) for q in vectors[:3] for i in np.argsort(-(vectors @ q))[:4]]


def test_surrogates_are_consistent_distinct_and_alike(spark, empty):
    # Made-up people, addresses and numbers.
    rows = [(1, "Mr. John Smith met Mrs. Smith, mail a.b7@mail.example.org, +1 (974) 555-3436."), (2, "mail a.b7@mail.example.org from 10.20.30.40"), (3, None)]
    rows += [(i, f"call +1 (974) 555-{i:04d}") for i in range(4, 400)]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    first, second = out[1].text, out[2].text
    assert "Smith" not in first and "a.b7@" not in first and first.startswith("Mr. ") and " Mrs. " in first
    assert first.split("mail ")[1].split(",")[0] == second.split("mail ")[1].split(" ")[0]
    assert out[3].text is None and out[3].n_replaced == 0
    phones = [out[i].text for i in range(4, 400)]
    assert len(set(phones)) == len(phones) and not set(phones) & {r[1] for r in rows}
    assert surrogates.replace_personal_data(empty, "key").count() == 0


def test_names_keep_their_surrogate_wherever_they_stand(spark):
    # Made-up people.
    rows = [(None, "Mr. John Smith met Mrs. Smith. Smith's dog saw John, and SMITHERS too."), (None, "Frau Smith und Ms. Anna O'Brien: O'Brien sang."), (3, "Smith is no one here.")]
    rows += [(4, "Mr. Baker is a baker. Baker bakes."), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    out = [r.text for r in surrogates.replace_personal_data(table, "key").collect() if r.text]
    first = next(t for t in out if t.startswith("Mr. ") and "dog" in t)
    john, smith = first.split()[1:3]
    assert first == f"Mr. {john} {smith} met Mrs. {smith}. {smith}'s dog saw {john}, and SMITHERS too." and smith != "Smith"
    second = next(t for t in out if t.startswith("Frau "))
    anna, brien = second.split("Ms. ")[1].split(":")[0].split()
    assert second == f"Frau {smith} und Ms. {anna} {brien}: {brien} sang." and anna.endswith("na") and brien != "O'Brien"
    assert "Smith is no one here." in out
    assert any(t.endswith(" is a baker. Baker bakes.") and not t.startswith("Mr. Baker") for t in out)
    with pytest.raises(ValueError):
        surrogates.replace_personal_data(table, "")


def test_hexadecimal_secrets_are_replaced_in_their_letter_case(spark):
    # Made-up secrets.
    secrets = ["9c3fa8e01b7d" * 3, "9C3FA8E01B7D" * 3, "9c3FA8e01B7d" * 3]
    table = spark.createDataFrame([(i, f'TOKEN = "{s}"') for i, s in enumerate(secrets)], "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(table, "key").collect()}
    new = [out[i].text.removeprefix('TOKEN = "').removesuffix('"') for i in range(3)]
    assert all(out[i].n_replaced == 1 and len(new[i]) == 36 and int(new[i], 16) for i in range(3)) and not set(new) & set(secrets)
    assert new[0] == new[0].lower() and new[1] == new[1].upper() and new[2] not in (new[2].lower(), new[2].upper())


def test_an_entity_that_is_a_texts_only_one_is_replaced(spark):
    # Made-up people, addresses, numbers and secrets.
    titles = f"{surrogates.FEMALE}|{surrogates.MALE}".split("|")
    entities = [f"{title} {name}" for title in titles for name in ("Müller", "Иванова", "Παππάς")]
    entities += ["a.b@mail.example.org", "1.2.3.4", "ab" * 16, "AB" * 16, "AKIA" + "ABCD" * 4, "ghp_" + "aBcD" * 9]
    entities += ["AB12 CDEF GHIJ KLMN", "4111 1111 1111 1111", "(97) 555-3436", "123-45-6789"]
    table = spark.createDataFrame([(i, f"so {e} said") for i, e in enumerate(entities)], "doc_id long, text string")
    out = surrogates.replace_personal_data(table, "key").collect()
    assert [entities[r.doc_id] for r in out if r.n_replaced != 1 or entities[r.doc_id] in r.text] == []


def test_revisits_take_the_latest_earlier_response(spark):
    # Made-up captures.
    rows = [
        (1, "http://www.a.org/x/?utm_source=f", 100, "response", {"ETag": '"1"', "Server": "old", "Content-Length": "5"}, "one"),
        (2, "https://a.org/x", 9000, "response", {"ETag": 'W/"2"'}, "two"),
        (3, "https://a.org/x#top", 200, "revisit", {"etag": '"1"', "server": "new", "content-length": "0"}, None),
        (4, "https://a.org/x", 90000, "revisit", {"ETag": '"2"'}, None),
        (5, "https://a.org/x", 90001, "revisit", {"ETag": '"3"'}, None),
        (6, "https://b.org/", 5, "revisit", {}, None),
        (7, None, None, "revisit", None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, t long, kind string, headers map<string,string>, body string")
    out = {r.record_id: r for r in revisits.resolve_revisits(records.selectExpr("*", "timestamp_seconds(t) captured_at")).collect()}
    assert [(i, out[i].outcome, out[i].body) for i in range(3, 8)] == [
        (3, "resolved", "one"), (4, "resolved", "two"), (5, "changed", None), (6, "no response", None), (7, "no response", None)
    ]
    assert out[3].headers == {"etag": '"1"', "server": "new", "content-length": "5"}


@pytest.mark.parametrize("value", [" a  b   c\n\n d \n  e", "x\x1cy \x85 z", "<|endoftext|> a", "don't DON'T 123 ４５ é́", "ab" * 4000, ""])
def test_token_ids_and_counts_equal_the_tokenizers(value):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(value, add_special_tokens=False).ids
    assert packing.encoder(f"{folder}/byte_bpe_50k").ids(value).tolist() == full
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json").encode(value, add_special_tokens=False).ids
    assert token_counts.part_counts(f"{folder}/word_bpe_49k.json").count(value) == len(words)


def test_packing_is_complete_and_gapless(docs, empty):
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k"
    rows = packing.pack(docs, vocabulary, 256, 2).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    ids = np.append(packing.encoder(vocabulary).ids(text(6, 6000)), 2).astype("<u4")
    pieces = sorted((r for r in rows if r.doc_id == 29), key=lambda r: r.piece)
    assert sum(p.length for p in pieces) == len(ids)
    assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)
    assert packing.pack(empty, vocabulary).count() == 0


def test_packing_leaves_little_room(spark):
    r = random.Random(0)
    table = spark.createDataFrame([(i, text(i, r.randint(1, 120))) for i in range(3000)], "doc_id long, text string")
    rows = packing.pack(table, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k", 512, 2).collect()
    fewest = -(-sum(r.length for r in rows) // 512)
    assert len({r.sequence_id for r in rows}) <= 1.015 * fewest + 1


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    by_target = defaultdict(list)
    for r in rows:
        by_target[r.source_size, r.target].append(r)
    assert abs(sum(t for _, t in by_target) - 1.5 * sum(s for s, _ in by_target)) < 1e-6
    for (size, target), own in by_target.items():
        assert target <= 2 * size and abs(sum(r.taken for r in own) - target) <= 2 * max(r["size"] for r in own)
    assert mixing.mix(empty).count() == 0


def test_outliers_reject_symbol_noise_only(spark, docs, empty):
    rows = [(i, text(i, 100), "en", "a") for i in range(300)] + [(999, text(5, 100).replace(" ", "### "), "en", "a")]
    out = {r.doc_id: r for r in outliers.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not out[999].kept and not out[999].base_failed and sum(r.kept for r in out.values()) >= 297
    odd = {r.doc_id: r for r in outliers.quality_verdicts(docs).collect()}
    assert odd[30].n_dup_lines == 29 and odd[30].n_repeat_words == 90 and odd[30].base_failed and odd[25].n_words == 0
    assert outliers.quality_verdicts(empty).count() == 0


def test_outliers_of_small_sources_are_judged_by_wider_estimates(spark):
    # Made-up noise in a source, a language and an unnamed source that are each too small for an estimate.
    rows = [(i, text(i, 100), "en", f"site {i % 20}") for i in range(300)] + [(i, text(i, 100), "fr", "b") for i in range(300, 305)]
    noise = [(i, text(i, 100).replace(" ", "### "), *group) for i, group in enumerate([("en", "site 3"), ("fr", "b"), ("en", None)], 900)]
    table = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r for r in outliers.quality_verdicts(table).collect()}
    assert len(out) == len(rows) + len(noise) and not any(r.base_failed for r in out.values())
    assert not any(out[i].kept for i in (900, 901, 902)) and sum(r.kept for r in out.values()) >= 300


def test_toxicity_on_held_out_texts(spark, docs):
    # Made-up insults stand for toxic wording.
    rows = [(i, text(i, 60) + (" grumblefool snotwurz " if i % 4 == 0 else " ") + text(i + 5000, 30), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.where("doc_id < 600").select("doc_id", "toxic"))
    out = toxicity.toxicity(table.where("doc_id >= 600"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in out]) >= 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity(docs, model).collect())


def test_toxic_texts_of_a_rare_language_are_found(spark):
    # Made-up insults stand for toxic wording: three in each language, one of them in each toxic text.
    insults = {"common": ["grumblefool", "snotwurz", "dungbrain"], "rare": ["quarkzopf", "pfuhlwicht", "jauchgnom"]}
    rows = []
    for i in range(4000):
        lang, toxic = "rare" if i % 20 < 1 else "common", int(i // 20 % 2 == 0)
        rows.append((i, f"{text(i, 40)} {insults[lang][i // 40 % 3] if toxic else ''} {text(i + 5000, 20)}", toxic, lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 3200").select("doc_id", "toxic"))
    out = toxicity.toxicity(table.where("doc_id >= 3200 and lang = 'rare'"), model).collect()
    assert len(out) == 40 and np.mean([r.predicted == r.toxic for r in out]) >= 0.95
