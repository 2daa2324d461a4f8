"""Corpus operators against brute-force versions, round trips and held-out accuracy, on rows the tests build."""

from __future__ import annotations

import json
import os
import random
import textwrap
import time

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import (
    byte_bpe,
    decontamination,
    language_id,
    license_scan,
    license_texts,
    main_text,
    near_duplicates,
    quality,
    surrogates,
    token_counts,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, component string"
ODD_TEXTS = [None, "", " \n\t", "one", "!!! 123", "word " * 3000]


def frame(spark, texts, first=0):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "en", "x") for i, t in enumerate(texts)], DOCS)


def prose(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(texts, width, percent):
    sets, parent = [shingles(t, width) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    return parent


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(8):
        base = prose(rng, rng.choice([6, 30, 120, 300]))
        for changes in (0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    got = near_duplicates.near_duplicate_groups(frame(spark, texts), width, percent).collect()
    assert [r["component_id"] for r in sorted(got)] == brute_components(texts, width, percent)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(shingles(t, width)) for i, t in enumerate(texts)}


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, ["a b c d e f"] * 3 + [None, None, "other words stand here"])
    kept = near_duplicates.one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]


def test_benchmark_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (3, 9, 10, 11, 40)]
    texts = [" ".join(prose(rng, 50) + item[: rng.choice([9, 10, 40])] + prose(rng, 20)) for item in items * 4] + ODD_TEXTS
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    for row in decontamination.benchmark_hits(frame(spark, texts), benchmark).collect():
        words = decontamination.words(texts[row["doc_id"]])
        hit, found = set(), set()
        for item, own in enumerate(items):
            n = min(10, len(own))
            windows = [own[i : i + n] for i in range(len(own) - n + 1)]
            for i in range(len(words) - n + 1):
                if words[i : i + n] in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))


def test_byte_bpe_equals_the_library_and_decodes(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD_TEXTS, "naïve  Straße — 東京 🙂🙂 it's", "x" * 5000, "abcab" * 900, "a\r\n\r\n  b"]
    rows = byte_bpe.encode_and_decode(frame(spark, texts), ranks).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_chunked_token_counts_equal_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        tokenizer = token_counts.load(f.read())
    rng = random.Random(1)
    parts = ["word", " ", "  ", "\n", "é", "🙂", "123", "it's", "<|endoftext|>", "!?", " the", "x" * 90]
    for _ in range(60):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(400)))
        assert token_counts.count_tokens(tokenizer, text, chunk=120, overlap=10) == len(whole.encode(text, add_special_tokens=False))


def test_each_distinct_word_is_encoded_once_and_texts_count_as_a_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        content = f.read()
    rng = random.Random(4)
    parts = ["word", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u200b", "\u3000", "é", "²", "123", "it's", "<|endoftext|>", "!?", " the", "x" * 90]
    texts = pd.Series([None, "", *["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]], dtype=object)
    (counted,) = token_counts._count(iter([texts]), content)
    assert counted["n_tokens"].tolist() == [len(whole.encode(t or "", add_special_tokens=False)) for t in texts]
    words = token_counts.WordCounts(token_counts.load(content), limit=3)
    assert words.of("again and again and again") == 5 and set(words) == {"again", " and", " again"}
    assert words.of("x" * 90) > 0 and len(words) == 3


def test_tokenizers_that_see_across_white_space_get_whole_texts():
    settings = {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False}, "normalizer": None, "added_tokens": []}
    assert token_counts.counts_by_word(json.dumps(settings))
    token = {"content": "<end>", "lstrip": True, "rstrip": False}
    for other in ({"pre_tokenizer": None}, {"normalizer": {"type": "Strip"}}, {"added_tokens": [token]}):
        assert not token_counts.counts_by_word(json.dumps(settings | other))


def test_languages_are_told_apart(spark):
    words = {"en": "the of and with this that have from".split(), "de": "der die und mit nicht auch über für".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang, "x") for i in range(120) for lang in words]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.train_language_model(docs.filter("doc_id < 90"))
    held = docs.filter("doc_id >= 90").select("doc_id", F.col("text"), "lang")
    for lang in words:
        assert {r["lang_pred"] for r in language_id.predict_language(held.filter(F.col("lang") == lang), model).collect()} == {lang}
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(frame(spark, ODD_TEXTS), model).collect()}
    assert [odd[i] for i in (0, 1, 2, 4)] == ["und"] * 4
    assert language_id.train_language_model(docs.limit(0)) is None


def test_toxic_words_are_found_when_disguised(spark):
    # Made-up sentences for the test.
    rows = [(f"you are an idiot and number {i}", 1) for i in range(40)] + [(f"a calm day with number {i}", 0) for i in range(200)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["what an 1d10t you are", "what an іdіоt you are", "a calm walk", None, ""]
    scores = [r["score"] for r in sorted(toxicity.toxicity_scores(frame(spark, texts), model).collect())]
    assert min(scores[:2]) > 0.5 > max(scores[2:])


def test_harmless_words_that_begin_like_toxic_ones_do_not_count(spark):
    # Made-up sentences for the test.
    insults = ["worthless", "pathetic", "an idiot", "disgusting", "a disgrace", "dumb"]
    rows = [(f"you are {insults[i % 6]} and number {i}", 1) for i in range(120)]
    rows += [(f"a calm day with {'a dumbbell' if i % 40 == 0 else 'number'} {i}", 0) for i in range(400)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    harmless = ["This is worth reading.", "The path is long.", "An idiom.", "He came in disguise.", "Lift the dumbbell."]
    texts = harmless + [f"You are {insult}." for insult in insults] + ["Such idiots."]
    scores = [r["score"] for r in sorted(toxicity.toxicity_scores(frame(spark, texts), model).collect())]
    assert max(scores[:5]) < 0.3 < min(scores[5:])


def test_surrogates_keep_format_identity_and_turn_back(spark):
    # Made-up personal data for the test.
    text = "Mail a.b7@mail.example.com or +1 (476) 555-6291, from 10.0.0.7, card 4111111111111111, Mrs Anna Berg. Again a.b7@mail.example.com"
    new, found = surrogates.replace_entities(text, b"key")
    assert found == 6 and len(surrogates.ENTITY.findall(new)) == 6
    old_values, values = ([m[0] for m in surrogates.ENTITY.finditer(t)] for t in (text, new))
    assert values[0] == values[-1] and not set(values) & set(old_values)
    assert values[4].split()[1] in surrogates.FIRST_NAMES["female"]
    many = {surrogates.surrogate("ip", f"10.0.{i}.{j}", b"key") for i in range(40) for j in range(40)}
    assert len(many) == 1600
    rows = surrogates.with_surrogates(frame(spark, ODD_TEXTS), "key").collect()
    assert [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])] == ODD_TEXTS


def test_secrets_are_replaced_in_every_usual_form():
    # Made-up credentials for the test.
    secrets = {
        'TOKEN = "{}"': "0123456789abcdef0123456789abcdef01234567",
        'token = "{}"': "0123456789abcdef0123456789abcdef01234567",
        "password: '{}'": "correct horse",
        '{{"api_key": "{}"}}': "sk-Zx81_qwPLm",
        "export DB_PASSWORD={}": "hunter2hunter",
        "aws_secret_access_key = {}": "wJalr/K7MDENG+bPxRfi",
    }
    made = []
    for line, secret in secrets.items():
        text = line.format(secret)
        new, found = surrogates.replace_entities(text, b"key")
        assert found == 1 and secret not in new and len(new) == len(text)
        start = text.index(secret)
        assert new[:start] == text[:start] and new[start + len(secret) :] == text[start + len(secret) :]
        made.append(new[start : start + len(secret)])
    assert made[0] == made[1]
    for text in ("Password: ask the office.", "token = next_token(line)", "The secret: patience."):
        assert surrogates.replace_entities(text, b"key") == (text, 0)


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<html><head><title>T</title><script>'</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use the best of cookies and it is fine for you to accept them.</div>"
        "<article><h1>A title</h1><p>It was the best of times and it was the worst of\n times &amp; more.<p>Short <b>one</b>.</p></article>"
        "<div id=comments><p>This is the first of the comments and it is long enough to count.</p></div><footer>&copy; Me</footer></body></html>"
    )
    assert main_text.main_text(page) == "A title\n\nIt was the best of times and it was the worst of times & more.\n\nShort one."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_quality_counts_and_verdict(spark):
    rng = random.Random(4)
    good = [" ".join(prose(rng, 80, 5000)) for _ in range(30)]
    texts = [*good, "a b c a b c x", "same line\nsame line\n\n\nother # $", "@@ ## " * 5 + " ".join("%&" * 5 + str(i) for i in range(90)), *ODD_TEXTS]
    docs = frame(spark, texts)
    rows = sorted(quality.quality_verdicts(docs, quality.language_references(frame(spark, good))).collect())
    by_text = {texts[i]: r for i, r in enumerate(sorted(quality.quality_verdicts(docs.select("doc_id", "text"), []).collect()))}
    assert len(rows) == len(texts) and by_text["a b c a b c x"]["n_repeat_words"] == 6
    assert by_text["same line\nsame line\n\n\nother # $"]["n_dup_lines"] == 1
    kept = {r["n_words"]: r["kept"] for r in rows}
    assert kept[80] and not kept[100]


def test_rows_of_table_cells_are_no_prose(spark):
    rng = random.Random(6)
    common = "the of and to in is that for it was".split()
    good = [" ".join(w for _ in range(60) for w in (rng.choice(common), "".join(rng.choices("aeinorst", k=6)))) + "." for _ in range(20)]
    # Made-up table rows for the test: the same words, with a bar after every few cells of signs.
    cells = [" ".join(f"{w} |{''.join(rng.choices('|-+=/#', k=5))}|" for w in text.split()) for text in good]
    rows = quality.quality_verdicts(frame(spark, good + cells), quality.language_references(frame(spark, good))).collect()
    assert [r["kept"] for r in sorted(rows)] == [True] * 20 + [False] * 20
    assert not any(r["base_failed"] for r in rows)


def test_whole_licence_texts_and_notices_within_a_line_are_found():
    for name, text in license_texts.LONG_TEXTS:
        lines = textwrap.wrap(text, 70)
        comment = "Prose before it.\n\n# Copyright 2020 X\n#\n# " + "\n# ".join([*lines[:3], "", *lines[3:]]) + "\n\nProse after it."
        assert [f[0] for f in license_scan.find_licenses(comment, 0.85)] == [name]
    found = license_scan.find_licenses("Copyright 2020 X. Released under the MIT License. Have fun.", 0.85)
    assert found == [("MIT", 1.0, "Released under the MIT License.")]


def test_licence_notices_survive_small_changes():
    found = license_scan.find_licenses("Prose.\nlicensed under the APACHE license version 2.0\nMore prose.", 0.85)
    assert [name for name, _, _ in found] == ["Apache-2.0"]
    assert license_scan.find_licenses(None, 0.85) == license_scan.find_licenses("the license of the version", 0.85) == []


def test_benchmark_ids_are_never_rounded(spark):
    benchmark = spark.createDataFrame([(9007199254740993, "one two three"), (None, "four five six")], "item_id long, text string")
    rows = decontamination.benchmark_hits(frame(spark, ["ONE two, three four", "x four five-six x"]), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == {0: (4, 3, ["9007199254740993"]), 1: (5, 3, ["null"])}


def test_people_stay_the_same_person_throughout_a_text():
    # Made-up personal data for the test.
    new, found = surrogates.replace_entities("Mrs Anna Berg met Anna Berg. Anna stayed, Dr Berg left; an annal on bergs.", b"key")
    words = new.replace(".", "").replace(",", "").replace(";", "").split()
    first, last = words[1:3]
    assert (first, last) != ("Anna", "Berg") and first in surrogates.FIRST_NAMES["female"]
    assert words[4:6] == [first, last] and words[6] == first and words[9] == last
    assert new.endswith("an annal on bergs.") and found == 5


def test_numbers_of_people_and_accounts_are_replaced_in_their_format():
    # Made-up numbers for the test; the account and card numbers have check digits that hold.
    values = ["(555) 123-4567", "555-123-4567", "219-09-9999", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2001:db8:85a3::8a2e:370:7334", "4111 1111 1111 1111"]
    for value in values:
        new, found = surrogates.replace_entities(f"It is {value}, they say.", b"key")
        own = new.removeprefix("It is ").removesuffix(", they say.")
        assert found == 1 and own != value and len(own) == len(value), value
        assert [c for c in own if c in " -():"] == [c for c in value if c in " -():"]
        assert surrogates.replace_entities(new, b"key")[1] == 1
    assert surrogates.is_iban(surrogates.surrogate("iban", values[3], b"key"))
    assert surrogates.check_digit_holds(surrogates.surrogate("card", values[6], b"key"))
    for text in ("DE00 3704 0044 0532 0130 00", "At 12:30:45 in room 555-12.", "Version 1.2.3"):
        assert surrogates.replace_entities(text, b"key") == (text, 0)


def test_replaced_texts_keep_columns_of_any_name(spark):
    # A made-up address for the test.
    docs = spark.createDataFrame([(1, "a@b.example.com", 7, "x")], "doc_id long, text string, n_entities int, replaced_text string")
    row = surrogates.replace_in_column(docs, "key").first()
    assert (row["doc_id"], row["n_entities"], row["replaced_text"]) == (1, 7, "x") and row["text"] != "a@b.example.com"


def test_chance_words_of_toxic_texts_stay_out_of_the_lexicon(spark):
    # Made-up sentences for the test: one insult, and random words that no text shares on purpose.
    rng = random.Random(7)
    rows = [(" ".join(["you idiot" if toxic else "good day", *prose(rng, 30, 3000)]), int(toxic)) for toxic in [True] * 60 + [False] * 400]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert {entry for entry, weight in model.weights.items() if weight} == {" idiot"}


def test_sections_of_an_article_and_other_languages_stay():
    # Made-up pages for the test.
    kept = [f"{name} is a part of the article and it has a text of its own for the test." for name in ("One", "Two", "Three")]
    names = ["section-header", "notice-period", "social-history"]
    article = "".join(f"<div class='{n}'><p>{t}</p></div>" for n, t in zip(names, kept))
    assert main_text.main_text(f"<article>{article}<div class='share'>Share this</div></article>") == "\n\n".join(kept)
    polish = "Dawno temu żył sobie król który miał trzy córki " * 5
    assert main_text.main_text(f"<nav><a href='/'>Dom</a></nav><div><p>{polish}</p></div><footer>Stopka</footer>") == polish.strip()


def test_broken_pages_and_texts_without_spaces_take_no_longer_than_others():
    """Time grows with the length, not with its square: each would take minutes otherwise."""
    began = time.monotonic()
    assert main_text.main_text("<article><p>It was the best of times, it was the worst of times.</p></article>" + "<a " * 200_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = token_counts.load(f.read())
    text = "".join(random.Random(3).choices("abcdefgh12345", k=1_500_000))
    assert token_counts.count_tokens(tokenizer, text) > 100_000
    assert time.monotonic() - began < 60


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, f"the words of number {i} are here", "en", "x") for i in range(40)], DOCS)
    model = language_id.train_language_model(docs)
    assert [r["lang_pred"] for r in language_id.predict_language(frame(spark, ["² ½ ①"]), model).collect()] == ["und"]
