"""Corpus operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import (benchmark_leaks, bpe, inner_products, language, licenses, repeated_windows, secrets,
                          simhash, suffix_repeats, token_counts)

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def prose(chance: random.Random, n: int) -> str:
    return " ".join("".join(chance.choice("abcdefgh") for _ in range(chance.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, a text that repeats itself, and odd rows."""
    chance = random.Random(5)
    base, shared = prose(chance, 120), prose(chance, 70)
    rows = [base, base, base.replace(" ", "  ", 3), base + " tail", prose(chance, 90) + " " + shared, shared + "\n" + prose(chance, 40),
            " ".join([prose(chance, 25)] * 4), None, "", "   ", "one", "Ünï cødé " * 30, "x" * 50_000]
    rows += [base.rsplit(" ", n)[0] for n in range(1, 30)] + [prose(chance, 60) for _ in range(40)]
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further columns have names that operators use themselves.
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, words string, secrets int")
    return frame.repartition(4).cache()


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.read_rank_file(bpe.default_vocabulary())


def test_encoding_equals_the_reference_library_and_decodes_to_the_text(docs, texts, ranks):
    import tiktoken

    reference = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=bpe.coder(ranks).ranks, special_tokens={})
    coded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(coded) == len(texts)
    assert coded == bpe.encode_texts(docs, ranks, decoded="decoded").collect()
    for row in coded:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    chance = random.Random(1)
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "--", "=", "é", "12", "'s", "漢", "\x1c", "\x85", "tion"]
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 40)))
        assert np.frombuffer(bpe.coder(ranks).encode(text), "<u4").tolist() == reference.encode_ordinary(text)


def test_long_pieces_are_encoded_alike_where_scans_meet(ranks):
    import tiktoken

    coder = bpe.coder(ranks)
    reference = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    chance = random.Random(2)
    # Made up: single pieces without a space, longer than one scan.
    for text in ("".join(chance.choices(["the", "ing", "er", "q", "tion"], k=40_000)), "-=" * 10_000 + "-" * 50_001 + "=*" * 20_000):
        assert len(text) > bpe.SCAN_BYTES
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == reference.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()


def test_decoding_takes_less_than_looking_up_each_token(ranks):
    coder, chance = bpe.coder(ranks), random.Random(3)
    ids = np.array(chance.choices(list(coder.tokens), k=200_000), "<u4")

    def one_by_one():
        return b"".join(map(coder.tokens.__getitem__, ids.tolist()))

    def seconds(work) -> float:
        start = time.process_time()
        work()
        return time.process_time() - start

    packed = ids.tobytes()
    assert coder.decode(packed) == one_by_one()
    assert min(seconds(lambda: coder.decode(packed)) for _ in range(9)) < 0.6 * min(seconds(one_by_one) for _ in range(9))
    with pytest.raises((KeyError, IndexError)):
        coder.decode(np.array([coder.never], "<u4").tobytes())


@pytest.mark.parametrize("length", [2, 7, 20])
def test_removed_windows_equal_brute_force(docs, texts, length):
    seen, expected = set(), {}
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        expected[doc] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    found = repeated_windows.remove_repeated_windows(docs, length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def shared_words(texts: list[tuple]) -> dict[int, set[int]]:
    """Places of the words in runs of 50 that another document holds too, by brute force."""
    owners, split = {}, {doc: (text or "").split() for doc, text in texts}
    for doc, words in split.items():
        for i in range(len(words) - 49):
            owners.setdefault(tuple(words[i:i + 50]), set()).add(doc)
    return {doc: {j for i in range(len(words) - 49) if len(owners[tuple(words[i:i + 50])]) > 1 for j in range(i, i + 50)}
            for doc, words in split.items()}


def found_words(docs, texts: list[tuple]) -> dict[int, set[int]]:
    found = {doc: set() for doc, _ in texts}
    for row in suffix_repeats.repeated_passages(docs, 50).collect():
        assert row.other_doc != row.doc_id
        found[row.doc_id] |= set(range(row.first_word, row.last_word))
    return found


def test_shared_passages_are_found_exactly(docs, texts):
    expected = shared_words(texts)
    assert any(expected.values())
    assert found_words(docs, texts) == expected


def test_passages_around_a_line_of_many_documents_are_found(spark):
    chance = random.Random(8)
    line = prose(chance, 30)
    # Two documents each share 25 words before or after the line, which all of them hold.
    own = [prose(chance, 25) for _ in range(300)]
    texts = [(i, " ".join([prose(chance, 20), *((own[i % 300], line) if i % 2 else (line, own[i % 300])), prose(chance, 20)]))
             for i in range(600)]
    expected = shared_words(texts)
    assert all(expected.values())
    assert found_words(spark.createDataFrame(texts, "doc_id long, text string"), texts) == expected


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    prints = {doc: simhash.fingerprint(text) for doc, text in texts}
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints


def test_fingerprint_counts_bits_of_shingle_hashes():
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e a")]
    assert simhash.fingerprint("A b\tc  d E a") == sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint("A b") == xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_license_places(spark):
    # License lines made up around the public phrases.
    rows = [(1, "MIT License. mit-license, CC BY 4"), (2, None), (3, "nothing here"), (4, "the GNU General Public  License"),
            (5, "Permission is hereby granted, free of charge, to any person getting a copy of this software and its associated "
                "documentation files, to deal in the Software without restriction"), (6, "gnu general license")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert [(p.first, p.last, p.label, p.phrase) for p in found[1].places] == [
        (0, 1, "mit", True), (2, 3, "mit", True), (4, 5, "cc-by", True)]
    assert [(p.first, p.label) for p in found[4].places] == [(1, "gpl")]
    assert [(p.label, p.phrase) for p in found[5].places] == [("mit", False)]
    assert not found[2].places and not found[3].places and not found[6].places and found[2].n_words == 0


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for this test.
    drawn = "q7Zp2LxV9tKd4RmW8sYbN3cHfJ6gTuEa"
    text = f"é token=secret:abcdefgh12 API_KEY = 'abcdefgh' AKIA{'A1' * 8} {'0a' * 20} {drawn} src/main/java/some/path0"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain text")], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    # The first assignment's value is too short, and its match is spent on it.
    assert [(s.kind, text[s.start:s.end]) for s in found[1].secrets] == [
        ("assign", "API_KEY = 'abcdefgh"), ("access", f"AKIA{'A1' * 8}"), ("hex", "0a" * 20), ("random", drawn)]
    assert not found[2].secrets and not found[3].secrets
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(secrets.find_secrets(docs)).collect()}
    assert masked[1] == "é token=secret:abcdefgh12 [secret]' [secret] [secret] [secret] src/main/java/some/path0"
    assert masked[2] is None and masked[3] == "plain text"


def test_benchmark_items_with_other_values(spark):
    # A question made up for this test, verbatim, with other values, and with values that don't fit each other.
    item = "Last week Tom bought 12 apples and Anna gave him 3 km of rope, then Tom sold 12 apples to Ben again."
    other = "Last week Sue bought 5 apples and Max gave him 7 km of rope, then Sue sold 5 apples to Leo again."
    rows = [(1, "so it goes. " + item + " The end."), (2, other), (3, other.replace("sold 5", "sold 6")), (4, item.upper()),
            (5, "Last week it rained."), (6, None)]
    docs, items = (spark.createDataFrame(r, s) for r, s in (
        (rows, "doc_id long, text string"), ([(9, item), (8, ""), (7, None)], "item_id long, text string")))
    found = {(r.doc_id, r.item_id): r.changed for r in benchmark_leaks.find_leaks(docs, items, overlap=0.5).collect()}
    assert {k: v for k, v in found.items() if k != (4, 9)} == {(1, 9): False, (2, 9): True}


def test_benchmark_items_with_other_names_at_sentence_starts(spark):
    # A question made up for this test, with other values, in lower case, and with names that don't fit each other.
    item = "Tom has 12 apples. Anna gives him 3 more. Ben eats 5. Then Tom sells 2. How many are left?"
    other = "Sue has 7 apples. Mia gives him 4 more. Leo eats 6. Then Sue sells 1. How many are left?"
    plain = "The old mill stands by a river. It was built of stone. Nobody lives there now."
    rows = [(1, item), (2, "Read this. " + other), (3, other.replace("Then Sue", "Then Max")), (4, plain.lower())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, plain)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 9): False, (2, 9): True, (4, 8): False}


def test_short_benchmark_items_are_matched_whole(spark):
    # Questions and texts made up for this test.
    items = ["What is photosynthesis?", "Name 3 rivers", "7", "Who wrote Emma", "...", "What is the longest river of this country?"]
    texts = ["We ask: what is Photosynthesis? And more.", "What is osmosis? What is photosynthesis", "name 4 rivers", "Name 3 rivers. 7",
             "photosynthesis is what", "Who wrote Emma, who wrote Emma?", "17 77", None, "", "what is the longest river"]
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    expected = set()
    for i, item in enumerate(items[:5]):
        for d, text in enumerate(texts):
            asked, told = split(item), split(text)
            places = [at for at in range(len(told) - len(asked) + 1) if told[at:at + len(asked)] == asked]
            if asked and places:
                expected.add((d, i, 1.0, places[0], False))
    docs, asked = (spark.createDataFrame(list(enumerate(x)), s) for x, s in ((texts, "doc_id long, text string"), (items, "item_id long, text string")))
    assert {tuple(r) for r in benchmark_leaks.find_leaks(docs, asked).collect()} == expected


def test_highest_inner_products_equal_brute_force(spark):
    chance = np.random.default_rng(2)
    points = np.vstack((chance.integers(-9, 9, (700, 5)), np.ones((300, 5)))).astype(float)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame([*rows, (5000, None), (5001, [1.0, None, 1.0, 1.0, 1.0]), (5002, [1.0])], "id long, vector array<double>")
    found = inner_products.highest_inner_products(vectors, vectors.where(F.col("id") % 50 == 0), 4).collect()
    expected = set()
    for q in range(0, 1000, 50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(1000), -scores)) if i != q][:4]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_token_counts_follow_edits(ranks, monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT", 5)
    encode = token_counts.encoding(ranks).encode_ordinary
    count, chance = (lambda text: len(encode(text))), random.Random(3)
    parts = ["the", " ", "  ", "\n", "a", "'s", "'", " b", "12", "é", "!!", " of", "x y z ", "漢字"]
    for _ in range(1500):
        text = token_counts.CountedText("".join(chance.choices(parts, k=chance.randint(0, 50))), count)
        assert text.tokens == count(text.text)
        for _ in range(2):
            size = len(text.text) + 1
            cuts = sorted(chance.sample(range(size), min(size // 2 * 2, 2 * chance.randint(0, 2))))
            edits = [(a, b, chance.choice(["", "new", " ", "z z"])) for a, b in zip(cuts[::2], cuts[1::2])]
            expected = text.text
            for a, b, new in reversed(edits):
                expected = expected[:a] + new + expected[b:]
            text.edit(edits)
            assert (text.text, text.tokens) == (expected, count(expected))


def test_masked_counts_are_those_of_the_masked_text(spark, ranks, tmp_path):
    # Credentials made up for this test: a random string alone, and several forms, some of which overlap.
    drawn = "q7Zp2LxV9tKd4RmW8sYbN3cHfJ6gTuEa"
    rows = [(1, f"see {drawn} here"), (2, f"token=AKIA{'A1' * 8} and {'0a' * 20}, {drawn} too"), (3, "plain text"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    encode = token_counts.encoding(ranks).encode_ordinary
    masked = secrets.mask_secrets(secrets.find_secrets(spark.read.parquet(f"{tmp_path}/documents.parquet"))).collect()
    found = {r.doc_id: r for r in token_counts.masked_token_counts(spark, str(tmp_path)).collect()}
    assert {i: r.n_tokens_masked for i, r in found.items()} == {r.doc_id: len(encode(r.text or "")) for r in masked}
    assert {i: r.n_edits for i, r in found.items()} == {r.doc_id: (r.text or "").count("[secret]") for r in masked}
    assert found[1].n_edits == 1


def test_languages_are_told_apart_on_held_out_documents(spark, small):
    docs = language.read_documents(spark, small)
    model = language.train(docs.where(~language.is_held_out()))
    held = language.identify_languages(docs.where(language.is_held_out()), model).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert sum(r.rejected for r in held) <= 0.01 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 - 34"), (4, "Привет, как дела сегодня вечером")], "doc_id long, text string")
    answers = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert all(answers[i].lang_pred == "und" and answers[i].score == 0 for i in (1, 2, 3))
    assert all(r.rejected for r in answers.values())


def test_operators_accept_an_empty_table(docs, ranks):
    none = docs.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    vectors = none.select(F.col("doc_id").alias("id"), F.array(F.lit(1.0)).alias("vector"))
    model = language.train(none.withColumn("lang", F.lit("en")))
    for result in (bpe.encode_texts(none, ranks), repeated_windows.remove_repeated_windows(none), simhash.near_duplicate_groups(none),
                   suffix_repeats.repeated_passages(none), licenses.scan_licenses(none), secrets.find_secrets(none),
                   benchmark_leaks.find_leaks(none, items), inner_products.highest_inner_products(vectors, vectors),
                   token_counts.count_tokens(none, ranks), language.identify_languages(none, model)):
        assert result.count() == 0


def test_token_ids_must_decode_to_the_text(spark, docs, texts, monkeypatch):
    import corpus_pipeline

    coded = corpus_pipeline.encode_tokens(spark, docs, "")
    assert coded.columns == [*docs.columns, "token_ids", "n_tokens"] and len(coded.collect()) == len(texts)
    encode = bpe.encode_texts
    monkeypatch.setattr(bpe, "encode_texts", lambda *args, **names: encode(*args, **names).withColumn("decoded", F.lit("other").cast("binary")))
    with pytest.raises(Exception, match="don't decode"):
        corpus_pipeline.encode_tokens(spark, docs, "").collect()


def test_pipeline_keeps_clean_documents_and_the_columns(spark, odd):
    import corpus_pipeline

    before = spark.read.parquet(f"{odd}/documents.parquet")
    after = corpus_pipeline.run(spark, odd)
    assert after.columns == [*before.columns, "token_ids", "n_tokens"]
    assert 0.8 * before.count() < after.count() < before.count()
    assert after.where("text is null or n_tokens = 0").count() == 0


def test_known_secrets_equal_a_plain_search(spark):
    # Credentials made up for this test, in all forms, touching and overlapping each other.
    chance = random.Random(12)
    bits = ["token=", "Secret : '", "api_key=\"", "AKIA", "A1B2" * 4, "0a1b" * 8, "é", " ", "/", "-", "x", "abcdefg1", "\n"]
    texts = ["".join(chance.choices(bits, k=chance.randint(0, 40))) for _ in range(300)] + [None, ""]
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assign = re.compile("(?i:(?:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for i, text in enumerate(texts):
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        known = [(s.start, s.rank, s.end) for s in found[i] if s.kind != "random"]
        assert known == sorted(want)
        assert not any(s.start < end and start < s.end for s in found[i] if s.kind == "random" for start, _, end in want)


def test_long_runs_equal_a_plain_search(spark):
    # Strings made up for this test.
    chance = random.Random(5)
    bits = ["a", "B7", "_", "+/", "==", "-", " ", "é", "😀", ".", "\n", "x" * 15, "y" * 16]
    texts = ["".join(chance.choices(bits, k=chance.randint(0, 40))) for _ in range(300)] + [""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.m for r in frame.select("doc_id", secrets.matches(F.col("text"), secrets.RANDOM, "random").alias("m")).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), m.end(), m[0]) for m in re.finditer("[A-Za-z0-9+/_=-]{16,}", text)]
        assert [(m.start, m.end, m.value) for m in found[i]] == want


def test_texts_are_searched_once_for_each_form(spark):
    # Credentials made up for this test, in capitals between letters beyond ASCII.
    frame = spark.createDataFrame([(1, "É API_KEY=ABCDEFGH1 İ PassWD: abcdefgh2"), (2, None)], "doc_id long, text string")
    found = secrets.find_secrets(frame)
    assert {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in found.collect()} == {
        1: [(2, 19, "assign"), (22, 39, "assign")], 2: []}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == len(secrets.KINDS)


def test_random_strings_are_told_from_names_in_code(spark):
    # Random strings and program names made up for this test.
    chance = random.Random(31)
    words = ("get set user account name list value index parse config server connection request handler response buffer "
             "default widget order service manager factory cache token stream table column query result session").split()
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    drawn = ["".join(chance.choices(symbols, k=chance.randint(16, 64))) for _ in range(600)]
    names = []
    while len(names) < 3000:
        parts = chance.choices(words, k=chance.randint(3, 7))
        shape = len(names) % 4
        name = ["_".join(parts), parts[0] + "".join(map(str.capitalize, parts[1:])), "_".join(parts).upper(), "/".join(parts)][shape]
        names.append(name + str(chance.randint(0, 99)) * chance.randint(0, 1))
    frame = spark.createDataFrame([(i, f"a {v} b") for i, v in enumerate(drawn + names)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(frame).where("size(secrets) > 0").collect()}
    missed, false = sum(i not in found for i in range(600)), sum(i >= 600 for i in found)
    assert missed <= 60 and false <= 30, (missed, false)


def test_time_grows_with_the_number_of_secrets(spark):
    # Assignments made up for this test.
    text = " ".join(f"token=abcdefgh{i}" for i in range(4000))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    row = secrets.mask_secrets(found).first()
    assert row.text == " ".join(["[secret]"] * 4000) and len(row.secrets) == 4000
