"""Corpus operators against brute force, round trips and held-out rows, on small invented texts."""

import collections
import glob
import gzip
import os
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from supplylens.llm import (
    contamination,
    hilbert,
    jaccard,
    language,
    likelihood,
    lines,
    packing,
    surrogates,
    toxicity,
    warc,
    wordhash,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in "bdgkmt" for b in "aeiou" for c in "lnrs"]
#: Null, empty and blank texts, a long one, and column names that the operators also use.
ODD = [None, "", " \n\t\n", "x " * 30_000, "one", "Ünïcode ✓ !!! ###"]


def text_of(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def words_of(text):
    return tuple(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: fresh text, exact copies, copies with a word changed, odd texts."""
    rng = random.Random(3)
    made = ["\n".join(text_of(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    for i in range(0, 30, 3):
        words = made[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        made += [made[i], " ".join(words)]
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "a text without an id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_hilbert_curve_visits_every_cell_in_unit_steps():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        index = hilbert.curve_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_hilbert_shards_have_equal_counts_and_no_gaps(docs, empty):
    placed = hilbert.hilbert_shards(docs.drop("text"), ["source", "lang", "n_chars"], ["doc_id"], shards=7).toPandas()
    counts = placed.groupby("shard").slot.agg(["count", "nunique", "max"])
    assert len(placed) == docs.count()
    assert len(counts) == 7 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["nunique"] == counts["count"]).all() and (counts["max"] + 1 == counts["count"]).all()
    assert hilbert.hilbert_shards(empty.drop("text"), ["source"], ["doc_id"]).count() == 0


def test_shard_files_hold_whole_rows_and_can_be_skipped(spark, docs, tmp_path):
    path = str(tmp_path / "shards")
    placed = hilbert.hilbert_shards(docs, ["source", "n_chars"], ["doc_id"], shards=7, path=path)
    whole = collections.Counter(map(tuple, docs.collect()))
    assert collections.Counter(map(tuple, placed.select(docs.columns).collect())) == whole
    assert sorted(os.path.basename(p) for p in glob.glob(f"{path}/shard=*")) == [f"shard={i}" for i in range(7)]
    ranges = []
    for file in glob.glob(f"{path}/shard=*/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        ranges += [c.statistics for c in map(group.column, range(group.num_columns)) if c.path_in_schema == "source"]
    assert 0 < sum(r.has_min_max and r.min <= "s0" <= r.max for r in ranges) < len(ranges) * 2 / 3


def test_repeated_lines_match_brute_force(docs, empty, texts):
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    seen, pairs = [], set()

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    for i, text in enumerate(texts):
        kept, own = [], (text or "").split("\n")
        filled = [k for k, line in enumerate(own) if words_of(line)]
        again = set()
        for pair in zip(filled, filled[1:], strict=False):
            both = tuple(own[k] for k in pair)
            again |= set(pair) if both in pairs else set()
            pairs.add(both)
        for k, line in enumerate(own):
            words = words_of(line)
            if k not in again if len(words) < 5 else not any(near(words, s) for s in seen):
                kept.append(line)
            if len(words) >= 5:
                seen.append(words)
        assert got[i] == (None if text is None else "\n".join(kept))
    assert lines.remove_repeated_lines(empty).count() == 0


def test_copies_with_short_lines_vanish_whole(spark):
    menu = "Home\nOur products\n\nContact us today"
    page = "Summary\nthis page has one long line of text\nThe end"
    rows = [menu, page, menu, page, "Summary\nanother text that only shares its short lines\nThe end", "Home", "Home\nContact us today"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [(r.text, r.removed_lines) for r in lines.remove_repeated_lines(table).orderBy("doc_id").collect()]
    assert got == [(menu, 0), (page, 0), ("", 3), ("", 3), *[(t, 0) for t in rows[4:]]]


def test_near_duplicate_classes_match_brute_force(docs, empty, texts):
    got = {r.doc_id: (r.class_id, r.links) for r in jaccard.near_duplicate_classes(docs).collect()}
    runs = [words_of(t) for t in texts]
    sets = [{w[i : i + 5] for i in range(max(1, len(w) - 4))} if w else set() for w in runs]
    classes, links = list(range(len(texts))), collections.defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
                if runs[i] != runs[j]:
                    links[i].add(runs[j])
                    links[j].add(runs[i])
    assert {i: got[i] for i in range(len(texts))} == {i: (classes[i], len(links[i])) for i in range(len(texts))}
    assert got[None] == (None, 0)
    assert jaccard.near_duplicate_classes(empty).count() == 0


def test_masks_find_thirteen_words_with_two_replaced():
    for a in range(13):
        for b in range(a):
            same = [i not in (a, b) for i in range(13)]
            assert any(
                all(same[i + k] for k, bit in enumerate(mask) if bit == "1")
                for mask in contamination.MASKS
                for i in range(13 - len(mask) + 1)
            ), (a, b)


def test_benchmark_overlaps_tolerate_replaced_words(spark, docs, empty):
    rng = random.Random(5)
    item = text_of(rng, 20).split(" ")
    changed = item.copy()
    changed[4] = changed[12] = "other"
    benchmark = spark.createDataFrame([(1, " ".join(item), "x"), (2, "too short", "x"), (3, None, "x")], "item_id long, text string, doc_id string")
    leaks = spark.createDataFrame(
        [(900, "before it " + " ".join(item) + " after"), (901, " ".join(changed)), (902, " ".join(item[:9])), (903, text_of(rng, 300))],
        "doc_id long, text string",
    )
    found = contamination.benchmark_overlaps(docs.select("doc_id", "text").union(leaks), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.words, r.equal_words) for r in found} == {(900, 1, 2, 20, 20), (901, 1, 0, 20, 18)}
    assert contamination.benchmark_overlaps(empty, benchmark).count() == 0
    assert contamination.benchmark_overlaps(leaks, benchmark.limit(0)).count() == 0


def test_words_of_scripts_without_spaces_and_of_other_punctuation():
    pairs = [("数据。处理ABC很快", "数 据 处 理 abc 很 快"), ("l’été «vert» — fin…", "l été vert fin"), ("ไทย", "ไ ท ย"), ("𠀀𠀁😀x", "𠀀 𠀁 x"), ("слово", "слово")]
    for text, spaced in pairs:
        got, want = wordhash.word_hashes([text, spaced])
        assert got.tolist() == want.tolist() and len(got) == len(spaced.split(" "))


def test_short_benchmark_items_are_found(spark):
    benchmark = spark.createDataFrame([(1, "five words make an item"), (2, "水在几度时会沸腾？")], "item_id long, text string")
    table = spark.createDataFrame([(1, "here five words make an item again"), (2, "问题：水在几度时会沸腾？一百度。"), (3, "five words make no item")], "doc_id long, text string")
    found = contamination.benchmark_overlaps(table, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.words) for r in found} == {(1, 1, 1, 5), (2, 2, 2, 8)}


def test_packed_pieces_give_back_every_token(docs, empty, texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.dropDuplicates(), packing.default_ranks_file()).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == np.cumsum([0, *sequence.length])[:-1].tolist()
        assert sequence.length.sum() <= 1024
    assert packing.pack_documents(empty, packing.default_ranks_file()).count() == 0


def test_special_tokens_and_endless_blanks_are_encoded_like_the_full_vocabulary():
    from tokenizers import Tokenizer

    ranks_file = packing.default_ranks_file()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.token_ids("<|endoftext|>", ranks_file).tolist() == [50256]
    for text in ("one  <|endoftext|>  two<|endoftext|><|endoftext", "a" + " " * 1_100_000 + "b <|endoftext|>"):
        assert packing.token_ids(text, ranks_file).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_toxicity_learns_terms_and_pairs(spark, empty):
    """The texts are made up: 'grubber' is an insult, 'folk' a group; only both together are toxic."""
    rng = random.Random(7)
    rows = []
    for i in range(1600):
        insult, group = i % 2, i // 2 % 2
        words = text_of(rng, 12).split(" ") + ["grubber"] * insult + ["folk"] * group
        rows.append((i, " ".join(words), float(insult and group)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic double")
    learned, unseen = labelled.where("doc_id < 1200"), labelled.where("doc_id >= 1200")
    model = toxicity.fit_toxicity(labelled.drop("toxic"), learned.select("doc_id", "toxic"), epochs=60)
    scored = toxicity.score_toxicity(unseen, model).toPandas()
    assert ((scored.toxicity >= 0.5) == (scored.toxic == 1)).mean() > 0.97
    odd = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].toxicity == odd[1].toxicity < 0.5
    assert toxicity.fit_toxicity(empty, learned.select("doc_id", "toxic")).score(np.empty(0, np.uint64)) == 0.5


def test_languages_of_unseen_texts(spark, empty):
    """Made-up languages that differ in their letters."""
    rng = random.Random(9)
    letters = {"aa": "abcdef", "bb": "defghi", "cc": "жзиклм"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(rng.randint(3, 900))), k) for i in range(80) for k in letters]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 50"))
    got = language.identify_languages(table.where("doc_id >= 50"), model).select("lang", "language.*").toDF("lang", "found", "score").toPandas()
    assert (got.lang == got.found).mean() > 0.97 and got.score.between(0, 1).all()
    assert model.predict([None, "", "12 !"]) == [("und", 0.0)] * 3
    assert language.fit_languages(empty).predict(["abc"]) == [("und", 0.0)]


def test_quality_counts_match_brute_force(spark, docs, empty, texts):
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    got = {r.doc_id: r for r in likelihood.score_quality(docs, trusted).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        filled = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + d for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for d in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(words) < 10 or 5 * len(covered) > len(words))
    assert likelihood.score_quality(empty, trusted).count() == 0


def test_quality_ratio_matches_brute_force(spark, docs, texts):
    trusted = range(0, 60, 2)
    table = spark.createDataFrame([(i,) for i in trusted] * 2, "doc_id long")
    got = {r.doc_id: r for r in likelihood.score_quality(docs, table, threshold=0.05).collect()}

    def buckets(text):
        words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        pairs = []
        for i, word in enumerate(words):
            seed = xxhash.xxh64_intdigest(word.to_bytes(8, "little"), 42)
            pairs.append(xxhash.xxh64_intdigest(words[i - 1].to_bytes(8, "little"), seed) if i else seed)
        return [h % likelihood.BUCKETS for h in words + pairs]

    rows = [(r.doc_id, r.text) for r in docs.collect()]
    corpus, target = collections.Counter(), collections.Counter()
    for doc_id, text in rows:
        corpus.update(buckets(text))
        if doc_id in trusted:
            target.update(buckets(text))

    def share(counts, bucket):
        return np.log((counts[bucket] + 1) / (counts.total() + likelihood.BUCKETS))

    for i, text in enumerate(texts):
        runs = buckets(text)
        ratio = sum(share(target, b) - share(corpus, b) for b in runs) / max(len(runs), 1)
        assert got[i].ratio == pytest.approx(ratio)
        assert got[i].kept == (not got[i].base_failed and ratio >= 0.05)
    assert {r.kept for r in got.values()} == {True, False}


def test_ordinary_numbers_stay(spark):
    """All texts here are made up."""
    clean = [
        "World War II (1939-1945) began on 1939-09-01. Population 1234567, version 10.2.3.4",
        "ISBN 978-0-306-40615-7 or 9780306406157, 0-306-40615-2; it cost 12 500 000 or 1.234.567,89 euros",
        "Chapter 1.2.3.4 of 300.1.2.3, part 20240131123456, pages 100-200 300-400, 3.14159265358979",
    ]
    numbers = [
        "+44 20 7946 0958", "(020) 7946 0958", "988-555-2485", "phone: 5552485", "4539 1488 0343 6467",
        "4539148803436467", "078-05-1120", "42.144.35.254", "+1 (988) 555-2485", "Tel. 030 1234567",
    ]
    rows = [(i, t) for i, t in enumerate([*clean, *(f"It is {n}, or so." for n in numbers)])]
    got = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    texts = {r.doc_id: r.text for r in got}
    assert [texts[i] for i in range(len(clean))] == clean
    for i, number in enumerate(numbers, len(clean)):
        digits = re.search(r"[\d+(][\d+() .-]*\d", number)[0]
        assert digits not in texts[i] and len(re.findall(r"\d", texts[i])) >= 4


def test_surrogates_are_consistent_distinct_and_alike(spark, docs, empty):
    """All personal data and secrets here are made up."""
    rows = [
        (1, "Write Bob.42@mail8.example.com or call +1 (988) 555-2485 from 42.144.35.254"),
        (2, "bob.42@mail8.example.com, 1 988 555 2485; Mrs Ada Lovel met господин Иван Петров; Mr Ada Lovel"),
        (3, 'token = "1beb58b8af68854f0e01b4ad40"'),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    first, second, third = [r.text for r in surrogates.replace_personal_data(table, "key").orderBy("doc_id").collect()]
    mail = re.findall(r"\S+@[\w.]+\w", first + " " + second)
    assert len(mail) == 2 and len(set(mail)) == 1 and "bob.42" not in mail[0]
    digits = [re.sub(r"\D", "", re.search(p, t)[0]) for p, t in ((r"\+\d \(\d{3}\) \d{3}-\d{4}", first), (r"\d \d{3} \d{3} \d{4}", second))]
    assert digits[0] == digits[1] != "19885552485"
    woman, man = re.search(r"Mrs (\w+na \w+na) met", second)[1], re.search(r"Mr (\w+n \w+n)$", second)[1]
    assert woman != man and re.search(r"господин [А-Яа-я]+ [А-Яа-я]+;", second) and "Иван" not in second
    assert re.fullmatch(r'token = "[0-9a-f]{26}"', third) and third != rows[2][1]
    same = surrogates.replace_personal_data(docs, "key").collect()
    assert collections.Counter(r.text for r in same) == collections.Counter(r.text for r in docs.collect())
    assert surrogates.replace_personal_data(empty, "key").count() == 0


def test_later_mentions_of_a_name_agree(spark):
    """The people are made up."""
    rows = [
        (1, "Mrs Ada Lovel came. Then Ada Lovel left; Lovel's car and Mrs Lovel stayed. Mr Bob Lovel saw Bob Lovel."),
        (2, "Ada Lovel has no title here."),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    first, second = surrogates.replace_personal_data(table, "key").orderBy("doc_id").collect()
    ada, lovel = re.match(r"Mrs (\w+) (\w+) came", first.text).groups()
    bob, his = re.search(r"Mr (\w+) (\w+) saw", first.text).groups()
    assert first.text == f"Mrs {ada} {lovel} came. Then {ada} {lovel} left; {lovel}'s car and Mrs {lovel} stayed. Mr {bob} {his} saw {bob} {his}."
    assert not {"Ada", "Bob", "Lovel"} & {ada, bob, lovel, his} and first.replaced == 6
    assert (second.text, second.replaced) == (rows[1][1], 0)


def test_surrogates_never_run_out(spark):
    """The numbers are made up: all of two digits, so that none is left to invent."""
    numbers = spark.range(10, 100).select(F.lit("number").alias("kind"), F.col("id").cast("string").alias("value"))
    got = surrogates.distinct_replacements(numbers, "key", attempts=2).collect()
    assert {r.replacement for r in got} == {r.value for r in got} == set(map(str, range(10, 100)))
    assert len(got) == 90 and all(r.replacement != r.value for r in got)
    name = surrogates.invented(F.lit("lovel"), F.lit("female"), F.col("id").cast("int"), "key")
    assert [len(r[0]) for r in spark.range(4).select(name).collect()] == [10, 12, 14, 16]


def test_arc_records_of_both_versions_survive_conversion(spark, tmp_path):
    """The archives are made up. Payloads hold text that looks like records."""
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    same, tricky = b"s" * 1000, b"\r\n\r\nWARC/1.0\r\n\xff\x00 filedesc:"
    heads = [b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n", b"2 0 Example\nall fields\n"]
    extra = [b"", b"200 - - 0 made.arc "]
    (tmp_path / "arc").mkdir()
    for version in (0, 1):
        data = b"filedesc://made.arc 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(heads[version]), heads[version])
        for i, block in enumerate([page + same, page + tricky, b"no header", page]):
            url = b"http://example.org/a b/%d" % i
            data += b"%s 192.0.2.1 2001010100000%d text/html %s%d\n%s\n" % (url, version, extra[version], len(block), block)
        name = tmp_path / "arc" / f"{version}.arc"
        name.write_bytes(gzip.compress(data) if version else data)
    warc.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    records = warc.read_warc(spark, str(tmp_path / "warc")).toPandas().sort_values(["url", "date"])
    assert records.record_type.tolist() == ["revisit", "response", "response", "response", "resource", "resource", "response", "response"]
    assert records.refers_to.iloc[0] == records.record_id.iloc[1]
    assert records.payload_bytes.tolist() == [1000, 1000, len(tricky), len(tricky), 9, 9, 0, 0]
    assert bytes(records.payload.iloc[2]) == tricky and zlib.crc32(records.payload.iloc[1]) == zlib.crc32(same)


def test_pipeline_keeps_one_clean_copy(spark, texts, tmp_path):
    rng = random.Random(13)
    leak = text_of(rng, 30)
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, leak])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert len(texts) not in ids
    assert {i for i in range(60) if len(words_of(texts[i])) > 5} <= ids


def test_stages_keep_columns_of_any_name(spark, texts, tmp_path):
    """The second rows of the first documents are repeated ones; some ids are null."""
    spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["doc_id", "a.b", "text", "toxicity", "removed_lines", "others", "class_id"]
    rows = [(i if i % 9 else None, i, t, "own", -i, [i], "x") for i, t in enumerate([*texts, *texts[:3]])]
    docs = spark.createDataFrame(rows, "doc_id long, `a.b` int, text string, toxicity string, removed_lines int, others array<int>, class_id string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.where("doc_id < 0")):
            kept = stage(spark, given, str(tmp_path))
            assert kept.columns == names and kept.schema == given.schema, name
            found = kept.collect()
            assert all(r["a.b"] == -r.removed_lines == r.others[0] and r.toxicity == "own" for r in found)
            assert bool(found) == (given is docs)
