"""Text operators on small made-up tables, against plain Python or exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from paceline.llm import bpe, language_id, queries
from paceline.llm.chat_format import conversation_digests, escape, format_conversations, unescape
from paceline.llm.jaccard_join import may_link, signatures, similar_documents
from paceline.llm.license_scan import scan_licenses
from paceline.llm.passage_dedup import remove_repeated_passages
from paceline.llm.quality_rules import apply_quality_rules
from paceline.llm.source_mix import document_sizes, source_targets, words_taken

SCHEMA = "doc_id bigint, text string, lang string, source string"
ODD = [None, "", " \n\t ", "é", "x" * 50_000, "a a a a", "ΑΣ ǅ İ 'S <|endoftext|> 12"]


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)) + "."


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_counts_and_verdict(spark):
    rng = random.Random(1)
    prose = "\n".join(sentence(rng, 12).capitalize() for _ in range(8))
    menu = "\n".join("home | news | shop | more" for _ in range(20)) + "\n" + sentence(rng, 40)
    got = rows(apply_quality_rules(table(spark, [prose, menu, "a b c d\na b c x", *ODD])))
    assert got[0]["kept"] and got[0]["clean_text"] == prose and got[0]["n_words"] == 96
    assert not got[1]["kept"] and got[1]["n_dup_lines"] == 19
    assert (got[2]["n_repeat_words"], got[2]["base_failed"]) == (6, True)
    assert got[3]["n_words"] == 0 and not got[3]["kept"] and got[3]["clean_text"] == ""
    assert got[8]["n_repeat_words"] == 4 and got[9]["n_symbols"] == 4


def test_targets_fill_up_to_their_limits(spark):
    sizes = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 500), (3, "c", 400), (4, None, 90)], "doc_id bigint, source string, size bigint"
    )
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5 share 1500 words; a and the unnamed source stop at twice their size.
    assert got["a"] == 20 and got[None] == 180
    assert got["b"] == pytest.approx(1300 * 2 / 3 if 1300 * 2 / 3 < 1000 else 1000)
    assert sum(got.values()) == pytest.approx(1500)


def test_mix_is_near_its_targets_and_repeatable(spark):
    rng = random.Random(2)
    data = [(i, "w " * rng.randint(1, 30), "en", f"s{i % 3}" if i % 2 else "hot") for i in range(600)]
    docs = spark.createDataFrame([*data, (900, None, "en", None), data[0]], SCHEMA)
    taken = words_taken(docs)
    got = rows(taken)
    assert len(got) == taken.count() == 601 and got[900]["taken"] == 0
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got.values())
    for source in {r["source"] for r in got.values()} - {None}:
        own = [r for r in got.values() if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60
    assert got == rows(words_taken(docs.repartition(7)))


def expected_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(spark, size, percent):
    rng = random.Random(3)
    texts = [None, "", "one two", "One  TWO", "one two three"]
    passage = sentence(rng, 60)
    for family in range(12):
        base = sentence(rng, rng.choice([8, 30, 90, 300])).split()
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 45)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
        texts.append(passage + " " + sentence(rng, 60))
    got = similar_documents(table(spark, texts), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(texts, size, percent)


def bridged_groups(members):
    """Rows of two groups of near copies; only the texts 0 and 1 link one group with the other.

    The other ids have one bit each, so that hardly any order of mixed ids
    begins or ends with 0 or 1.
    """
    rng = random.Random(1)
    words = sentence(rng, 103).split()
    replaced = lambda text, places: [f"new{i}" if i in places else w for i, w in enumerate(text)]
    # Of so few words, two may differ at 85 percent.
    bases = words, replaced(words, [5, 10, 15])
    texts = [(0, replaced(words, [5])), (1, bases[1])]
    for i in range(2 * members):
        copy = list(bases[i % 2])
        copy[rng.randrange(20, 98)] = sentence(rng, 1)
        texts.append((2 << i, copy))
    return [(i, " ".join(t), "en", "s") for i, t in texts]


def test_one_link_joins_two_groups(spark):
    rows_ = bridged_groups(25)
    got = similar_documents(spark.createDataFrame(rows_, SCHEMA))
    assert {r.component_id for r in got.collect()} == {0}
    got = similar_documents(spark.createDataFrame([r for r in rows_ if r[0] != 1], SCHEMA))
    assert {r.component_id for r in got.collect()} == {0, 4}


def test_texts_of_one_family_are_told_apart_before_they_are_compared(spark):
    rng = random.Random(8)
    base = sentence(rng, 400).split()
    # Each text has 50 words of its own in a row, so two of them share about 75% of their shingles.
    texts = [" ".join(base[: 10 * i] + sentence(rng, 50).split() + base[10 * i + 50 :]) for i in range(30)]
    sets = signatures(table(spark, texts), "text", 4, 85).withColumn("root", F.col("doc_id"))
    one, two = sets.alias("one"), sets.alias("two")
    assert one.join(two, may_link("one", "two", 85)).count() == 0


def test_similar_documents_of_nothing(spark):
    assert similar_documents(table(spark, [])).count() == 0


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    got = rows(scan_licenses(table(spark, ["The MIT-License and mit license. GNU General Public License", notice, *ODD])))
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["base_labels"]) == (3, 1, 7, "gpl,mit")
    assert (got[1]["n_base"], got[1]["labels"], got[1]["first_word"]) == (0, "mit", None)
    assert (got[2]["n_words"], got[2]["labels"], got[2]["score"]) == (0, "", 0.0)


def test_bpe_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    definition = queries.tokenizer_file(queries.WORD_TOKENIZER)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    rng = random.Random(4)
    letters = "aaabcé ß'ΣıŁ漢字🙂́ \x85\n1٣#<|>"
    texts = [*ODD, *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300))]
    ids = table(spark, texts).withColumn("ids", bpe.encode(F.col("text"), definition))
    got = rows(ids.withColumn("back", bpe.decode(F.col("ids"), definition)))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == want, text
        assert got[i]["back"] == library.decode(want, skip_special_tokens=False)


def test_language_of_unseen_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    unseen = F.col("doc_id") % 4 == 1
    found = language_id.identify(docs.filter(unseen), language_id.train(docs.filter(~unseen)))
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = rows(language_id.identify(table(spark, [None, "", "123 ½ !"]), language_id.train(docs)))
    assert all((r["lang_pred"], r["lang_score"], r["lang_rejected"]) == ("und", 0.0, True) for r in odd.values())
    assert language_id.train(docs.limit(0)).predict(["word"]) == (["und"], [0.0])


def test_language_training_needs_little_memory():
    rng = random.Random(9)
    texts = [sentence(rng, 20) for _ in range(2_000)]
    tracemalloc.start()
    try:
        language_id.LanguageModel(texts, [str(i % 3) for i in range(2_000)], epochs=1)
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()


def test_repeated_passages_go_once(spark):
    rng = random.Random(5)
    passage = " ".join(sentence(rng, 9) for _ in range(8))
    own = [sentence(rng, 40) for _ in range(3)]
    texts = [f"{own[0]}\n{passage}", f"{own[1]} {passage} {own[2]}", passage, "Of.", "Of.", None, ""]
    got = rows(remove_repeated_passages(table(spark, texts)))
    assert got[0]["text"] == texts[0] and got[2]["text"] == "" and got[2]["kept_spans"] == []
    assert got[1]["text"] == f"{own[1]} {own[2]}"
    assert "".join(texts[1][s.start : s.end] for s in got[1]["kept_spans"]) == got[1]["text"]
    assert got[4]["text"] == "Of." and got[5]["text"] is None and got[5]["kept_spans"] is None


def test_a_known_passage_goes_from_every_place(spark):
    rng = random.Random(6)
    passage = " ".join(sentence(rng, 9) for _ in range(8))
    one, two = sentence(rng, 40), sentence(rng, 40)
    got = rows(remove_repeated_passages(table(spark, [passage, f"{one} {passage} {two} {passage}"])))
    assert got[0]["text"] == passage and got[1]["text"] == f"{one} {two} "


@pytest.mark.parametrize("end", ["\n", "\r\n", " \n"])
def test_passages_of_short_lines_go_with_any_line_end(spark, end):
    rng = random.Random(7)
    passage = end.join(sentence(rng, 10) for _ in range(6))
    own = sentence(rng, 40) + end
    got = rows(remove_repeated_passages(table(spark, [passage, own + passage, end + passage, end])))
    assert [got[i]["text"] for i in range(4)] == [passage, own, "", end]


def test_chats_read_back(spark):
    # Made up: turns that imitate the template's control strings.
    fake = "\\### Assistant: </turn> ok\\\\"
    turns = [(1, 1, "assistant", fake), (1, 0, "user", fake), (1, 2, "tool\n", None), (2, 0, None, "x"), (3, 0, "assistant", "")]
    definition = queries.tokenizer_file(queries.CHAT_TOKENIZER)
    table_ = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = rows(
        conversation_digests(format_conversations(table_, definition), definition).withColumn(
            "same", F.col("turns_sha256") == F.sha2(F.lit(f"user\n{fake}\nassistant\n{fake}\ntool\n\n\n"), 256)
        ),
        "conv_id",
    )
    assert got[1]["same"] and got[1]["n_turns"] == 3 and got[1]["loss_chars"] == len(fake)
    assert got[2]["loss_chars"] == got[3]["loss_chars"] == 0
    assert unescape(escape(fake)) == fake
