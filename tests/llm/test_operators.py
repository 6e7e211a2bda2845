"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from vereda.llm import credentials, fingerprints, languages, line_dedup, mixing, near_dedup, perplexity, pieces, quality
from vereda.llm.texts import row_key

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, source string, n_chars long, key string, words int, row string"


def prose(seed, size, letters="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(size))


def odd_rows():
    """Texts made up for the tests: null, empty, blank, very long, repeated, with nulls in every column."""
    long_text = "\n".join(prose(s, 400) for s in range(60))
    texts = [
        None, "", " \t\n ", "one", "Ünïcode ÀÉ ß\nline\n\nline", "a b c d e f g h " * 9, prose(1, 90), prose(1, 90),
        prose(2, 40) + "\nShared line\n" + prose(3, 40), "日本語のテキスト", "x" * 3000, long_text, "tail \x00 ▁ end  ",
    ]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], None, "k", i, "r") for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, prose(5, 30), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), DDL)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_odd_rows_and_empty_tables_pass_every_operator(odd, empty, model_file):
    n = len(odd_rows())
    for docs, rows in ((odd, n), (empty, 0)):
        model = perplexity.learned(docs.select("text"))
        found = [
            line_dedup.drop_frequent_lines(docs),
            languages.with_language(docs, languages.learned(docs)),
            fingerprints.fingerprinted(docs),
            quality.judged(docs),
            pieces.with_pieces(docs, model_file),
            near_dedup.near_duplicates(docs),
            credentials.with_secrets(docs),
            perplexity.with_scores(docs, model),
            mixing.taken_words(docs),
        ]
        assert [len(f.collect()) for f in found] == [rows] * len(found)
        mixing.mixed_documents(docs).collect()


def test_frequent_lines_equal_reference_sql(spark):
    rows = [(i, f"  Same LINE\t\n{prose(i, 9)}\nÉtat\n" + ("rare" if i < 9 else "RARE ") * (i < 10), None) for i in range(12)]
    rows += [(90, None, None), (91, "", None), (92, "same line\nsame line", None)]
    got = line_dedup.drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string")).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    want = {r[0]: r[1:] for r in con.sql(line_dedup.DOCUMENT_LINE_DEDUP_SQL).fetchall()}
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert {r.doc_id: (r.n_lines, r.n_dropped, digest(r.text)) for r in got} == want
    assert sum(r.n_dropped for r in got) == 12 * 2 + 10 + 2


def test_language_of_held_out_texts():
    letters = {"xx": "abcdefg", "yy": "defghij", "zz": "hijklmn"}
    made = [(prose(s, 30, abc).encode(), lang) for s in range(60) for lang, abc in letters.items()]
    model = languages.fitted([t for t, _ in made], [lang for _, lang in made])
    tries = [(prose(s, 12, abc), lang) for s in range(1000, 1040) for lang, abc in letters.items()]
    right = [model.languages[int(model.probabilities(languages.subword_shares(t.encode())).argmax())] == lang for t, lang in tries]
    assert sum(right) / len(right) > 0.95


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = prose(4, 5000).encode()
    whole = languages.subword_shares(text)
    monkeypatch.setattr(languages, "SLICE", 1000)
    assert abs(languages.subword_shares(text) - whole).sum() < 0.02


def test_edited_texts_and_likeness(spark):
    texts = {i: prose(i % 37, 30 + i % 11) for i in range(150)} | {400: None, 9000: "x y"}
    rows = {r.doc_id: r for r in fingerprints.fingerprinted(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    for i, nxt in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[nxt] or ""
        half = len(text) // 2
        assert rows[i].edited == text[: len(text) - half] + other[:half]
        assert rows[i].next_anchors == rows[nxt].anchors
    assert rows[3].anchors == rows[40].anchors or texts[3] != texts[40]
    shared = [len(set(r.anchors) & set(r.edited_anchors)) for r in rows.values() if r.text and len(r.text) > 100]
    assert min(shared) > 0


def test_unlike_short_texts_have_unlike_fingerprints(spark):
    texts = ["", None, *(prose(s, n) for n in range(1, 8) for s in range(100 * n, 100 * n + 12))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r.anchors) for r in fingerprints.with_anchors(docs, "text", "anchors").collect()}
    assert found[0] == found[1] == ()
    assert all(found[i] for i in range(2, len(texts)))
    assert len({found[i] for i in range(2, len(texts))}) == len(set(texts[2:]))


def test_quality_counts_equal_brute_force(spark):
    texts = [prose(s, 60) + "\n" + ("a b c d e f g h i " * (s % 4)) + "\n#|x\n#|x\n" for s in range(12)] + ["w " * 30, "a b c d e f g h\na b c d e f g h"]
    rows = quality.judged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        words, lines = WORD.findall(r.text), [x for x in r.text.split("\n") if WORD.search(x)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_ids_equal_the_library(model_file):
    own = pieces.Encoder(model_file)
    texts = [
        "", " ", "   lead", "trail   ", "a    b\n\n  c\n", "▁x ▁", "naïve ﬁ 日本語 \x00 ퟿", "aaaa" * 40 + "the" * 30, "ab" * 1000,
        "<s> </s> <0x41>", "1234567 $%&", "\t　 x", prose(8, 500), "Supercalifragilisticexpialidocious" * 3, "é" * 33, "=" * 70,
    ]
    for text in texts:
        assert own.encode(text) == own.library.encode(text), text[:40]


def test_portions_of_a_text_give_the_same_ids(model_file, monkeypatch):
    monkeypatch.setattr(pieces, "PORTION", 50)
    monkeypatch.setattr(pieces, "REMEMBERED", 40)
    own = pieces.Encoder(model_file)
    text = prose(3, 300) + "   " + prose(4, 50) + "\n" + "z" * 200
    assert own.encode(text) == own.library.encode(text)


def plain_jaccard(a, b):
    return len(a.keys() & b.keys()) / len(a.keys() | b.keys())


def test_pairs_are_found_in_a_crowd_that_shares_a_template(spark):
    """Made-up texts that share three quarters of their words, each with one partner that is more alike."""
    template, texts = prose(700, 150), []
    for pair in range(350):
        own = prose(pair + 2000, 25)
        texts += [f"{template} {own} {prose(pair + 5000 + 1000 * k, 14)}" for k in range(2)]
    runs = [Counter(tuple(t.split()[i : i + 5]) for i in range(185)) for t in texts]
    assert all(plain_jaccard(runs[i], runs[i + 1]) > 0.8 for i in range(0, 700, 2))
    assert max(plain_jaccard(runs[i], runs[j]) for i in range(0, 700, 9) for j in range(700) if i // 2 != j // 2) < 0.78
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    heads = {r.copy_class: r.doc_id for r in found if r.first_copy}
    assert {r.doc_id: heads[r.copy_class] for r in found} == {i: i - i % 2 for i in range(700)}


def test_no_link_is_lost_in_groups_of_unlike_copies(spark):
    """Versions of a text that drift apart, so that many are unlike most others of their group."""
    texts = []
    for group in range(6):
        base = prose(group + 500, 120).split()
        for version in range(25):
            rng = random.Random(group * 100 + version)
            copy = list(base if version % 5 == 0 else texts[-1].split())
            for _ in range(2 if version % 5 else 3):
                copy[rng.randrange(len(copy))] = prose(rng.random(), 1, "klmnop") + "q"
            texts.append(" ".join(copy))
    runs = [Counter(tuple(t.split()[i : i + 5]) for i in range(116)) for t in texts]
    held = Counter(run for r in runs for run in r)
    rare = -math.log(0.01)
    smooth = lambda k: (1 - math.log(held[k] / len(texts)) / rare) / 2 if held[k] > 1 else 1
    weights = [{k: n * smooth(k) for k, n in r.items()} for r in runs]
    label = list(range(len(texts)))
    for a, left in enumerate(weights):
        for b in range(a):
            right = weights[b]
            shared = sum(min(w, right[k]) for k, w in left.items() if k in right)
            similar = shared / (sum(left.values()) + sum(right.values()) - shared) >= 0.8 or plain_jaccard(left, right) >= 0.8
            if similar and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    assert 6 < len(set(label)) < len(texts) - 20
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    heads = {r.copy_class: r.doc_id for r in found if r.first_copy}
    assert {r.doc_id: heads[r.copy_class] for r in found} == dict(enumerate(label))


def test_near_copies_are_linked_and_others_are_not(spark):
    base = {i: prose(i, 300).split() for i in range(12)}
    rows, group = [], {}
    for i, words in base.items():
        for k in range(4):
            edited = list(words)
            for place in range(k):
                edited[40 + 90 * place] = f"edit{k}"
            rows.append((100 * i + k, " ".join(edited)))
            group[100 * i + k] = 100 * i
    shared = prose(99, 60)
    rows += [(5000 + i, prose(500 + i, 200) + " " + shared) for i in range(40)]
    rows += [(9000 + i, "exactly the same short text") for i in range(50)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {}
    for r in found:
        classes.setdefault(r.copy_class, set()).add(r.doc_id)
    want = [{100 * i + k for k in range(4)} for i in base] + [{5000 + i} for i in range(40)] + [{9000 + i for i in range(50)}]
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, want))
    assert {r.doc_id for r in found if r.first_copy} == {min(c) for c in want}


def test_versions_of_a_frequent_text_are_linked(spark):
    """Made-up rows of which a third are copies of one text; two more differ from it in a few words."""
    base = prose(800, 200).split()
    edited = [[w if i not in places else f"edit{i}" for i, w in enumerate(base)] for places in ({50, 120}, {30, 90, 160})]
    texts = [" ".join(w) for w in [base] * 40 + edited] + [prose(i + 900, 200) for i in range(80)]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.first_copy} == {0, *range(42, 122)}


def test_one_of_repeated_rows_is_first(spark, tmp_path):
    rows = [(1, "one text that is repeated here")] * 3 + [(2, "one text that is repeated here"), (3, "another"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).where("first_copy").collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "3", "None"]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = near_dedup.document_copies(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), str(r.class_id)) for r in found) == [("1", "1")] * 3 + [("2", "1"), ("3", "3")] + [("None", "None")] * 2


def test_a_chain_of_links_is_one_component(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("x", "y")]
    labels = {r.node: r.label for r in near_dedup.classes(spark.createDataFrame(links, "a string, b string")).collect()}
    assert labels == {f"{i:03}": "000" for i in range(41)} | {"x": "x", "y": "x"}


def test_secrets_and_their_owners(spark):
    # all credentials here are made up for the test
    mixed = "Zq3xV9kLm2Pw8RtYb5Nc7Hd4"
    texts = [
        ("a", "password=abcdefgh1 Token : 'short' API_KEY=\"0123456789\""),
        ("b", "password=abcdefgh1 " + "AKIA" + "A1B2" * 4 + " " + "0f" * 20),
        ("a", f"see {mixed} here"),
        ("a", "Qq1" * 9),
        ("b", "Qq1" * 9),
        (None, None),
    ]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(texts)], "doc_id long, source string, text string")
    rows = {r.doc_id: [(s.kind, s.at, s.end, s.owners, s.live) for s in r.secrets] for r in credentials.with_secrets(docs).collect()}
    assert rows[0] == [("assign", 0, 18, 2, False), ("assign", 35, 54, 1, True)]
    assert rows[1] == [("assign", 0, 18, 2, False), ("access", 19, 39, 1, True), ("hex", 40, 80, 1, True)]
    assert rows[2] == [("mixed", 4, 28, 1, True)]
    assert rows[3] == rows[4] == rows[5] == []


def test_copied_private_keys_are_reported(spark):
    # the key is made up for the test
    text = "-----BEGIN RSA " + "PRIVATE KEY-----\nMIIabc0123456789\n"
    docs = spark.createDataFrame([(0, "a", text), (1, "b", text)], "doc_id long, source string, text string")
    assert [[(s.kind, s.owners, s.live) for s in r.secrets] for r in credentials.with_secrets(docs).collect()] == [[("key", 2, False)]] * 2


def test_word_pair_model(spark):
    texts = [prose(s % 9, 40) for s in range(30)] + [None, "", "Ab aB"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = perplexity.learned(docs.select("text"))
    counts = Counter(w for t in texts for w in [*WORD.findall((t or "").lower()), "\0"])
    total = sum(counts.values())
    assert (model.total, model.distinct) == (total, len(counts))
    for r in perplexity.with_scores(docs, model).collect():
        words = [*WORD.findall((r.text or "").lower()), "\0"]
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), len(words)) and math.isclose(r.base_score, want)
    # all words that may follow, known or not, share a probability of one
    hashes = docs.limit(1).select(perplexity.model_hashes(docs.text)).first()[0]
    import numpy as np

    every = np.concatenate([np.load(f"{model.folder}/words-{s}.npy") for s in range(model.shards)]).astype(np.int64)
    after = [perplexity.scored(model, np.array([hashes[0], w]))[2][1] for w in every]
    unseen = perplexity.scored(model, np.array([hashes[0], 12345]))[2][1]
    assert math.isclose(sum(10**x for x in after) + 10**unseen, 1, rel_tol=1e-6)


def test_scores_equal_a_brute_force_model_of_triples(spark):
    texts = [prose(s % 9, 25, "abc") for s in range(30)] + ["", "a b a b c", "new words here a b"]
    triples = lambda t: list(zip(*(["", "", *WORD.findall(t), ""][k:] for k in range(3))))
    three = Counter(x for t in texts[:-1] for x in triples(t))
    two = Counter()
    for (_, v, w), n in three.items():
        two[v, w] += 1 if v else n
    one = Counter(w for _, w in two)
    taken = lambda counts: [0, *perplexity.discounts(*(sum(c == n for c in counts.values()) for n in (1, 2, 3, 4)))]
    cuts = [taken(c) for c in (one, two, three)]

    def probability(counts, cut, context, word, lower):
        after = [n for key, n in counts.items() if key[:-1] == context]
        n = counts[*context, word]
        return (n - cut[min(n, 3)] + sum(cut[min(m, 3)] for m in after) * lower) / sum(after) if after else lower

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = perplexity.learned(docs.where(docs.doc_id < len(texts) - 1).select("text"))
    for r in perplexity.with_scores(docs, model).where("doc_id > 27").collect():
        want = 0
        for u, v, w in triples(r.text):
            spare = sum(cuts[0][min(n, 3)] for n in one.values()) / len(two)
            p = (one[w] - cuts[0][min(one[w], 3)]) / len(two) + spare / (len(one) + 1)
            want += math.log10(probability(three, cuts[2], (u, v), w, probability(two, cuts[1], (v,), w, p)))
        assert math.isclose(r.score, want, rel_tol=1e-9)


def test_stored_runs_of_words_take_five_bytes_and_are_found(spark, tmp_path):
    import numpy as np

    docs = spark.createDataFrame([(" ".join(f"w{k}" for k in range(3000)),)], "text string")
    model = perplexity.learned(docs)
    size = sum(len(np.load(f"{model.folder}/triple-single-{s}.npy", mmap_mode="r").tobytes()) for s in range(model.shards))
    assert size == 5 * 3001
    # the second and third key differ in their last bits only
    keys = np.array([5, 1 << 20, (1 << 20) + 3, 1 << 39], np.uint64)
    perplexity.save_keys(f"{tmp_path}/keys.npy", keys)
    wanted = np.append(keys[::-1], np.uint64((1 << 20) + 4)) << perplexity.UNUSED_BITS
    hit, at = perplexity.found_at(np.load(f"{tmp_path}/keys.npy"), wanted)
    assert dict(zip(hit.tolist(), at.tolist())) == {0: 3, 1: 2, 2: 1, 3: 0}


def test_rare_words_take_few_bytes_of_a_model(spark):
    docs = spark.createDataFrame([(" ".join(f"w{k}" for k in range(3000)),)], "text string")
    model = perplexity.learned(docs)
    # a word's hash, place and counts, and once each the pair and the triple that it ends
    assert sum(os.path.getsize(f"{model.folder}/{name}") for name in os.listdir(model.folder)) < 35 * 3001


def test_starts_of_texts_are_told_from_a_repeated_frequent_word(spark):
    import numpy as np

    for texts in (["a a a a b"], ["a a a a b", "c", ""]):
        model = perplexity.learned(spark.createDataFrame([(t,) for t in texts], "text string"))
        start = np.array([perplexity.START])
        assert perplexity.looked_up(model, "pair", start, (1, 1, 1, 0, 0), start).tolist() == [[0, len(texts), len(texts), 0, 0]]


def test_numbers_are_dealt_out_in_few_bytes_and_come_back():
    import numpy as np
    import pyarrow as pa

    numbers = np.minimum(np.random.default_rng(1).zipf(1.3, 20_000), 1 << 22)
    columns = [numbers, np.zeros(0, np.uint64), np.array([1 << 40]), np.array([255, 256])]
    blob = perplexity.packed(*columns)
    assert all(np.array_equal(x, y) for x, y in zip(perplexity.unpacked(pa.scalar(blob, pa.binary())), columns, strict=True))
    assert len(blob) < 1.8 * len(numbers)


def test_words_are_hashed_without_white_space_and_with_small_letters():
    import pyarrow as pa

    texts = ["", None, " \t\n ", " Ab\x0bÀB\u00a0c\x0c\r\nx\x00 ", "ab Àb\u00a0C x\x00", "àb\u00a0c"]
    hashes, sizes = perplexity.hashed(pa.array(texts))
    assert sizes.tolist() == [1, 1, 1, 4, 4, 2]
    assert hashes[3:7].tolist() == hashes[7:11].tolist() and hashes[6] == perplexity.END
    assert len({*hashes.tolist()}) == 5


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 7, 100):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3))).collect()
        assert sorted(r[0] for r in rows) == list(range(n))


def test_mix_meets_its_targets(spark):
    rows = [(i, "abcd"[i % 4] if i % 5 else None, prose(i, 20 + i % 90)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.taken_words(docs).drop("pieces").collect()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(WORD.findall(text))
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    targets, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        level = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        if not over:
            break
        targets |= {s: 2 * sizes[s] for s in over}
        open_sources, left = open_sources - over, left - sum(2 * sizes[s] for s in over)
    targets |= {s: weights[s] * level for s in open_sources}
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert math.isclose(r.target, targets[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - targets[s]) <= 3 * mixing.BLOCK_WORDS for s in sizes)
    again = mixing.taken_words(docs.repartition(7)).drop("pieces").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(taken.values())


def test_row_keys_tell_rows_apart(odd):
    keys = odd.select(row_key(odd.doc_id, odd.text)).collect()
    assert len(set(keys)) == len(keys) - 1


def test_row_keys_tell_null_from_empty_and_where_the_id_ends(spark):
    rows = [(None, "5 alpha"), ("5", "alpha"), ("5 alpha", None), ("5 alpha", ""), ("", "5 alpha"), (None, None), ("", "")]
    keys = spark.createDataFrame(rows, "doc_id string, text string").select(row_key(F.col("doc_id"), F.col("text"))).collect()
    assert len(set(keys)) == len(rows)
