"""Each text operator against a plain version, on small rows made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchmart.llm import (byte_pairs, chat, decontamination, host_rules, near_duplicates, personal_data,
                           quality_model, repeats, toxicity, warc)

ROWS = "doc_id long, text string, source string, found string, ids string, score string, id long"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("aeinorst") for _ in range(chosen.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, very long, repeated and ordinary texts, with columns whose
    names the operators use themselves."""
    texts = [None, "", " \n\t", prose(1, 30_000), "x" * 50_000, prose(2, 300), prose(2, 300),
             prose(2, 300) + " end", prose(3, 300), "Mail ann@example.org or +1 (212) 555-0100 now"]
    return spark.createDataFrame([(i, t, None if i % 3 else "a", "f", "i", "s", -i) for i, t in enumerate(texts)], ROWS)


def texts_of(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_empty_tables(docs):
    none = docs.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    assert host_rules.apply_host_rules(none).count() == 0
    assert personal_data.redact(none).count() == 0
    assert decontamination.remove_items(none, items).count() == 0
    assert near_duplicates.drop_copies(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert quality_model.score_quality(none, None).count() == 0


def test_host_rules(docs):
    rows = {r.doc_id: r for r in host_rules.apply_host_rules(docs).collect()}
    assert len(rows) == 10 and rows[0].n_words == rows[2].n_words == 0 and rows[0].base_failed
    assert rows[5].kept and rows[5].n_words == 300


def test_a_bad_host_takes_its_documents_down(spark):
    # Hosts and texts are made up for the test. The bad host has two thirds of all rows.
    rows = [(i, prose(i, 60), f"host{i % 10}") for i in range(100)]
    rows += [(100 + i, prose(100 + i, 60 if i % 4 == 0 else 5), "bad") for i in range(200)] + [(300, prose(300, 60), None)]
    kept = {r.doc_id for r in host_rules.apply_host_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(100), 300}


def test_measures_against_plain_python(spark, docs):
    texts = {**texts_of(docs), 20: "a b c\n\na b c\n \na b c # $x", 21: "\u00a0 a\x0bb\x1cc\u2003 d " * 30}
    rows = host_rules.measure_text(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered),
            sum(c in "#*$%&|<>" for c in text))


def test_repeated_word_runs(spark):
    text = "a b c d a b c e a b c\nx\nx"
    row = host_rules.measure_text(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_repeat_words, row.n_dup_lines, row.n_words) == (9, 1, 13)


def test_redaction(docs):
    rows = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert rows[9].text == "Mail [email] or [phone] now" and rows[0].text is None
    assert all(rows[i].text == t for i, t in texts_of(docs).items() if i not in (0, 9))


def test_secrets_are_learnt_from_few_rows(spark):
    # Keys and cue words are made up for the test; the last text has no cue that labels would know.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    texts = [f'{prose(i, 20)} token = "{key}" {i} {prose(i, 5)} 10.0.0.{i}' for i, key in enumerate(keys[:-1])]
    rows = spark.createDataFrame(enumerate([*texts, f'{prose(99, 20)} zugang = "{keys[-1]}" 7']), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.added] for r in personal_data.find_personal_data(rows).collect()}
    assert all(("secret", key) in found[i] for i, key in enumerate(keys))
    assert all(kind == "secret" for spans in found.values() for kind, _ in spans)


def test_secrets_are_learnt_wherever_they_are(spark):
    # Keys made up for the test, in half of the texts by their hash, among many plain texts.
    key = F.concat(F.lit("password: "), F.substring(F.upper(F.sha2(F.col("id").cast("string"), 256)), 1, 24))
    secret = spark.range(400).select(key.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) >= 500_000)
    plain = spark.range(40_000).select(F.concat(F.lit("part abcdefghijk-"), F.col("id") % 10).alias("text"))
    found = personal_data.find_personal_data(secret.union(plain)).where(F.size("added") > 0)
    assert found.where(F.col("text").startswith("password")).count() > 100
    assert found.where(F.col("text").startswith("part")).count() == 0


def test_decontamination(spark, docs):
    words = prose(3, 300).split()
    items = spark.createDataFrame([(1, " ".join(words[100:120])), (2, words[5]), (3, None), (4, " ".join(words[40:52]) + " zz")],
                                  "item_id long, text string")
    found = {r.doc_id: r.found for r in decontamination.find_items(docs, items, automaton_words=5).collect()}
    occurs = sum(w == words[5] for w in words)
    assert found[8]["n_hit"] == 20 + occurs and found[8]["items"] == ["1", "2"] and found[0]["n_words"] == 0


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "<|end|> </s> <\\/s> [INST] \\"), (1, 1, "user", None), (1, 2, "assistant", "[\\/INST]<"),
             (1, 2, "assistant", "[\\/INST]<"), (None, None, None, "x"), (2, 0, "assistant", "")]
    talks = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in talks.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                               chat.learnt_text(F.col("segments")).alias("learnt")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [(t[2], t[3] or "") for t in turns[:4]]
    assert rows[1].learnt == "[\\/INST]<" * 2 and [tuple(t) for t in rows[None].turns] == [("", "x")]


def test_signatures_estimate_similarity():
    a = np.r_[np.arange(100), np.repeat(np.arange(5), 7)]
    b = np.r_[np.arange(20, 110), np.repeat(np.arange(3, 8), 9)]
    agree = []
    for seed in range(40):
        runs = near_duplicates._mixed((np.r_[a, b] + 1000 * seed).astype(np.uint64)).view(np.int64)
        left, right = near_duplicates.signatures(runs, np.repeat([0, 1], [len(a), len(b)]), 2)
        agree.append((left == right).mean())
    assert abs(np.mean(agree) - near_duplicates._overlap(a, b)) < 0.03


def test_near_duplicates(docs):
    group = {r.doc_id: r.group_id for r in near_duplicates.group_copies(docs).collect()}
    assert group[5] == group[6] == group[7] == 5 and group[0] == group[1] == 0 and group[8] == 8


def edited_copies(seed: int, number: int) -> list[str]:
    """Copies of one text made up for the test, each with some of the same 14
    edits. Few are alike enough to be linked, and no single one links the rest."""
    chosen, words = random.Random(seed), prose(seed, 150).split()
    return [" ".join(f"new{i}" if i % 10 == 5 and i < 140 and chosen.random() < 0.5 else w for i, w in enumerate(words))
            for _ in range(number)]


def test_no_link_between_groups_is_left_out(spark):
    texts = edited_copies(7, 150)
    runs = [Counter(tuple(w[i:i + near_duplicates.WORDS]) for i in range(len(w) - near_duplicates.WORDS + 1))
            for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for i, one in enumerate(runs):
        for j, other in enumerate(runs[:i]):
            if expected[i] != expected[j] and (one & other).total() >= near_duplicates.SIMILARITY * (one | other).total():
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    rows = near_duplicates.group_copies(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in rows} == dict(enumerate(expected))


def assert_repeats_removed(docs):
    """Compares what is left with a search for every passage in every text."""
    length, texts = repeats.LENGTH, {i: t.encode() for i, t in texts_of(docs).items()}
    seen = Counter(hash(t[s:s + length]) for t in texts.values() for s in range(len(t) - length + 1))
    for row in repeats.remove_repeats(docs).collect():
        text, covered = texts[row.doc_id], set()
        for s in range(len(text) - length + 1):
            if seen[hash(text[s:s + length])] > 1:
                covered.update(range(s, s + length) if s - 1 not in covered else [s + length - 1])
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in covered)


def test_repeated_passages(docs):
    assert_repeats_removed(docs)


def test_a_line_in_very_many_texts(spark):
    line, passage = prose(1, 70), prose(2, 110)  # the line is shorter than a passage
    assert len(line) < repeats.LENGTH < len(passage)
    texts = [f"{prose(10 + i, 60)} {passage if i % 5 == 0 else line} {prose(9000 + i, 60)}" for i in range(1500)]
    assert_repeats_removed(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))


def test_matching_statistics():
    length = repeats.LENGTH
    for seed in range(12):
        chosen = random.Random(seed)
        base = bytes(chosen.choice(b"ab" if seed % 3 else b"a") for _ in range(1500))
        bodies = [base[chosen.randrange(700):chosen.randrange(750, 1500)] + bytes([97 + k % 2]) * k for k in range(5)]
        seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
        expected = [i + length <= len(b) and seen[b[i:i + length]] > 1 for b in bodies for i in range(len(b) + 1)]
        assert (repeats.matching_statistics(bodies) > 0).tolist() == expected


def test_byte_pairs_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = docs.select("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit(" é<|endoftext|>  ½ don't 日本")).alias("text"))
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(odd, path), path).collect():
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids and row.decoded == row.text


def test_quality_and_toxicity_learn(spark):
    good = [(i, prose(i, 80), 1, 0) for i in range(60)]
    poor = [(100 + i, " ".join(w + "$$$" for w in prose(i, 80).split()), 0, 0) for i in range(60)]
    rude = [(200 + i, prose(200 + i, 40) + " blockhead " + prose(300 + i, 40), 1, 1) for i in range(60)]
    rows = spark.createDataFrame([*good, *poor, *rude], "doc_id long, text string, good int, rude int")
    even = rows.where("doc_id % 2 = 0")
    model = quality_model.fit_quality(even, label="good")
    scored = quality_model.score_quality(rows.where("doc_id % 2 = 1"), model)
    assert scored.where((F.col("score") >= 0.5) == (F.col("good") == 1)).count() >= 85
    terms = toxicity.fit_toxicity(even.select("text", F.col("rude").alias("label")))
    new = spark.createDataFrame([("you blokhead",), ("you blockheads",), ("a plain text",), (None,)], "text string")
    assert [r.score > 0.5 for r in toxicity.score_toxicity(new, terms).collect()] == [True, True, False, False]


def test_short_and_compound_terms():
    # Made-up terms: one long enough to begin other words, one that only matches itself.
    lexicon = toxicity.Lexicon({"blockhead": True, "oaf": True}, {"blockhead"})
    found = {"total-blockhead": 1, "you_blockhead!": 1, "blokhead": 2, "oaf": 1, "(oaf)": 1, "big-oaf": 1, "oafs": 0, "loaf": 0}
    assert {word: lexicon[word] for word in found} == found


def test_short_terms_are_learnt(spark):
    rows = [(f"{prose(i, 20)} oaf {prose(100 + i, 20)}", 1) for i in range(30)] + [(prose(200 + i, 40), 0) for i in range(30)]
    assert "oaf" in toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))


def test_one_label_alone_is_the_score(docs):
    only = docs.select("text", F.lit(0).alias("label"))
    assert {r.score for r in quality_model.score_quality(docs, quality_model.fit_quality(only)).collect()} == {0.0}


def test_copies_do_not_change_the_toxic_terms(spark):
    # Texts and labels are made up for the test.
    rude = [(prose(i, 20) + " blockhead " + prose(100 + i, 20), 1) for i in range(30)]
    rows = [*rude, *((prose(200 + i, 40), 0) for i in range(30))]
    copies, edited = [rude[1]] * 300, [(rude[0][0] + f" copy{i}", 1) for i in range(300)]
    terms, copied, with_edits = (toxicity.learn_terms(spark.createDataFrame(r, "text string, label int"))
                                 for r in (rows, rows + copies, rows + edited))
    assert terms == copied and all(any("blockhead".startswith(t) for t in found) for found in (terms, with_edits))


def test_archives(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a/", "same"), (2, "https://b/", "same"), (3, None, None), (4, "u", "é" * 40_000)],
                                  "page_id long, url string, html string")
    warc.write_archives(warc.to_records(pages, "page_id", "url", "html"), scratch_dir)
    rows = {r.record_id: r for r in warc.read_archives(spark, scratch_dir).collect()}
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload is None
    assert bytes(rows["<urn:page:4>"].payload).decode() == "é" * 40_000 and rows["<urn:page:3>"].payload_bytes == 0
    assert warc.read_archives(spark, scratch_dir).where("target_uri like 'https%'").count() == 1
    # Other tools' archives: plain, and gzip members that do not state their length.
    records = [gzip.decompress(warc.record(r.asDict()))
               for r in warc.to_records(pages, "page_id", "url", "html").collect()]
    other = os.path.join(scratch_dir, "other")
    os.mkdir(other)
    with open(os.path.join(other, "a.warc"), "wb") as out:
        out.write(b"".join(records))
    with open(os.path.join(other, "b.warc.gz"), "wb") as out:
        out.write(b"".join(map(gzip.compress, records)))
    for payload in (True, False):
        found = Counter(r.record_id for r in warc.read_archives(spark, other, payload).collect())
        assert found == dict.fromkeys(rows, 2)


def test_archived_pages_against_plain_python(spark, scratch_dir):
    html = {1: "same", 2: "same", 3: None, 4: "", 5: "é\n", 6: "same", 7: "x" * 200_000}
    spark.createDataFrame([(i, "u", h) for i, h in html.items()], "page_id long, url string, html string").write.parquet(
        f"{scratch_dir}/pages.parquet")
    payloads = {i: (h or "").encode() for i, h in html.items()}
    last = {payload: i for i, payload in payloads.items()}
    expected = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit",
                 None if last[p] == i else last[p]) for i, p in payloads.items()}
    assert set(map(tuple, warc.page_archive_job(spark, scratch_dir).collect())) == expected
