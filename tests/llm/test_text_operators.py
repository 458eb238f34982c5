"""Licence scan, personal data, toxicity and tokenizing on made-up texts."""

import os
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimflow.llm import bpe, license_scan, personal_data, toxicity
from dimflow.llm.license_templates import PHRASES, TEMPLATES
from dimflow.llm.words import plain_words


def test_phrases_are_found_at_every_place():
    automaton = license_scan.TemplateAutomaton(PHRASES, TEMPLATES)
    text = "CC by cc-by x All rights reserved, all rights; GNU general public license general public license cc"
    words = plain_words(text)
    want = [(label, i) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == plain_words(phrase)]
    assert sorted(automaton.scan_words(words)[0]) == sorted(want)


def test_matching_finds_the_longest_common_runs():
    templates = [("a", "one two three four five"), ("b", "two three six two three four")]
    automaton = license_scan.TemplateAutomaton({}, templates, license_scan.Scan(min_words=2, max_gap=1))
    spans = automaton.scan_words(plain_words("zero two three four five nine one two three"))[1]
    assert ("a", 1, 5, 0.8) in spans
    assert all(0 < coverage <= 1 for *_, coverage in spans)


def test_templates_inside_a_longer_match_count():
    templates = [("long", "zero one two three four five six seven eight nine"), ("start", "zero one two three"),
                 ("middle", "two three four five"), ("other", "zero one two three ten")]
    automaton = license_scan.TemplateAutomaton({}, templates)
    spans = automaton.scan_words(plain_words("x zero one two three four five six y"))[1]
    assert spans == [("long", 1, 8, 0.7), ("middle", 3, 7, 1.0), ("other", 1, 5, 0.8), ("start", 1, 5, 1.0)]


def test_a_short_notice_counts_if_the_text_goes_on_like_a_longer_one(documents):
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [(1, f"{notice}. The rest is ours."), (2, f'{notice} (the "License"); you may not use this file except so.')]
    got = {r.doc_id: r.labels for r in license_scan.license_report(documents(texts)).collect()}
    assert got == {1: "apache-2.0", 2: "apache-2.0"}


def test_licence_labels_and_odd_rows(documents):
    mit = TEMPLATES[0][1].replace("Permission", "permission,").replace("free of charge", "free of any charge")
    got = {r.doc_id: r for r in license_scan.license_report(documents([(1, f"intro {mit} end"), (2, None), (3, "")])).collect()}
    assert got[1].labels == "mit" and 0.75 <= got[1].score <= 1
    assert (got[2].labels, got[2].n_words, got[2].first_word, got[2].score) == ("", 0, None, 0.0)


# Made-up addresses and numbers; the card numbers are well-known test numbers.
PRIVATE = ["a.b@mail.example.com, c@d", "a@b.c@d.e x_a@b.c_d@e.f", "1.2.3.4.5 999.1.1.1 10.0.0.255", "4111 1111 1111 1111 4111111111111112",
           "call +1 (555) 010-9999 now +12 3", "@@ +++ 1.2.3", "é 5500-0000-0000-0004", "0" * 3000, "a" * 5000 + "@b.c"]


def test_rules_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, value):
        digits = re.sub(r"\D", "", value)
        return {"email": True, "ip": all(int(p or 0) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    for text in PRIVATE:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if right(k, m[0])]
        assert sorted(personal_data.known_spans(text)) == sorted(want)


def test_luhn_check():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_known_spans_stay_and_others_never_overlap(documents):
    docs = documents([(i, f"{text} {i}") for i, text in enumerate(PRIVATE * 8)] + [(None, None)])
    got = personal_data.personal_data(docs).collect()
    assert len(got) == len(PRIVATE) * 8 + 1
    for row in got:
        assert set(map(tuple, row.known)) <= set(map(tuple, row.spans))
        added = [s for s in row.spans if s not in row.known]
        assert all(s is t or s.end <= t.start or t.end <= s.start for s in added for t in row.spans)


def test_every_proposal_is_an_example(spark):
    # Made-up proposals: a kind so rare that a sample of 40,000 could miss it.
    rows = spark.range(60_000).selectExpr(
        "id AS row", "CAST(id AS int) AS start", "if(id = 7, 'ip', 'card') AS kind", "array(double(id % 3)) AS features", "id % 2 = 0 AS known")
    got = {(r.kind, r.label): r.n for r in personal_data._examples(rows).groupBy("kind", "label").agg(F.sum("weight").alias("n")).collect()}
    assert got == {("card", 0): 29_999, ("card", 1): 30_000, ("ip", 0): 1}


def test_naming_a_group_does_not_make_a_text_toxic(spark, documents):
    # Made-up labels, in which toxic texts often name one group.
    texts = [(i, f"{'muslims are awful idiots' if i % 2 else 'the weather is fine'} w{i}") for i in range(400)]
    texts += [(1000 + i, f"people walk home w{i}") for i in range(50)]
    labels = spark.createDataFrame([(i, int(i < 1000 and i % 2)) for i, _ in texts], "doc_id long, toxic int")
    docs = documents(texts)
    fair = toxicity.train(docs, labels)
    plain = toxicity.train(docs, labels, toxicity.Training(swap_penalty=0.0))
    neutral = "muslims walk home"
    assert fair.score(neutral) < 0.5 and fair.score(neutral) < plain.score(neutral)
    assert fair.score("you awful idiots") > 0.7 > fair.score("")


def test_one_telling_word_is_enough(spark, documents):
    # Made-up texts and labels: toxic texts hold one to five of these words, in turn.
    insults = ["idiot", "moron", "loser", "scum", "clown", "trash", "pathetic", "worthless"]
    texts = [(i, " ".join(["some text", *(insults[(i // 40 + k) % 8] for k in range(0 if i % 8 else i // 8 % 5 + 1)), f"w{i}"]))
             for i in range(3200)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i, _ in texts], "doc_id long, toxic int")
    model = toxicity.train(documents(texts), labels)
    assert min(model.score(f"some text {word}") for word in insults) >= 0.7 > 0.1 > model.score("some text")


def test_toxicity_without_labels_keeps_all_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents([(1, "text"), (None, None)])
    assert toxicity.drop_toxic(docs, labels).count() == 2


def test_tokens_equal_those_of_the_whole_text(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World! it's 2024", None, "", " \t\n", "ÉCOLE école naïve space", "a<|endoftext|>b <|startoftext|>",
             "word " * 3000, "x" * 3000, "日本語 テスト", "Hello, World! it's 2024"]
    library = Tokenizer.from_file(path)
    tokenizer = bpe.WordTokenizer(path)
    for frequent in (0, 3, 1000):
        encoded = bpe.encode(documents(list(enumerate(texts))), tokenizer, frequent)
        rows = {r.doc_id: r for r in encoded.select("doc_id", "ids", bpe.decode(encoded["ids"], tokenizer).alias("text")).collect()}
        for i, text in enumerate(texts):
            want = library.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
            assert rows[i].text == library.decode(want, skip_special_tokens=False)
