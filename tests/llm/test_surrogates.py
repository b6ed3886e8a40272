"""Stand-ins: nothing real is left, forms are kept, same stays same and different stays different."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shopsignals.llm import surrogates
from shopsignals.llm.surrogates import replace_personal_data

SCHEMA = "doc_id long, text string, entities string, row int"


def replaced(spark, texts, key="k"):
    frame = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], SCHEMA)
    result = replace_personal_data(frame, key)
    assert result.columns == [*frame.columns, "n_replaced"]
    rows = result.collect()
    assert sorted((r.doc_id, r.entities, r.row) for r in rows) == [(k, "x", k) for k in range(len(texts))]
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_forms_are_kept(spark):
    # Made-up personal data.
    texts = {
        "call +1 (743) 555-3824, now": r"call \+1 \(\d{3}\) \d{3}-\d{4}, now",
        "at 152.143.123.131.": r"at (\d{1,3}\.){3}\d{1,3}\.",
        "4785 3805 9239 1139": r"4\d{3} \d{4} \d{4} \d{4}",
        "\nssn 123-45-6789;": r"\nssn \d{3}-\d{2}-\d{4};",
        "Ask Mrs. Anna Smith or HEIN.19@MAIL5.EXAMPLE.COM": r"Ask Mrs\. [A-Z][a-z]+na [A-Z][a-z]+ or [A-Z]+\.\d+@[A-Z]+\.EXAMPLE\.ORG",
        "господин Петров": "господин [А-Я][а-я]+",
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"###': r'token = "[0-9a-f]{40}"###',
    }
    for (old, shape), new in zip(texts.items(), replaced(spark, texts), strict=True):
        assert re.fullmatch(shape, new) and new != old, (old, new)


def test_same_entity_in_other_forms_and_with_other_keys(spark):
    # Made-up personal data.
    texts = ["+1 (743) 555-3824", "+1 743-555-3824", "a@b.example", "A@B.Example", "a@b.example", "Mr. Smith", "Mr Smith"]
    new = replaced(spark, texts)
    digits = [re.sub(r"\D", "", t) for t in new]
    assert digits[0] == digits[1] and new[2].lower() == new[3].lower() == new[4].lower() and new[5].split()[1] == new[6].split()[1]
    assert all(a != b for a, b in zip(new, replaced(spark, texts, "other"), strict=True))


def test_one_person_keeps_one_name(spark):
    # Made-up persons.
    texts = ["Mr. John Smith came. Smith's car, said John Smith to SMITH and Smithson.", "Mr. Smith", "Mr. Martin Luther King spoke", "Mr. J. Doe", "Smith alone"]
    first, second, third, fourth, fifth = replaced(spark, texts)
    given, surname = first.split()[1:3]
    assert first == f"Mr. {given} {surname} came. {surname}'s car, said {given} {surname} to {surname.upper()} and Smithson."
    assert second == f"Mr. {surname}" and surname != "Smith" and given != "John"
    assert re.fullmatch(r"Mr\. \w+ \w+ \w+ spoke", third) and not set(third.split()) & {"Martin", "Luther", "King"}
    assert "Doe" not in fourth and fifth == "Smith alone"


def test_clean_and_odd_texts_stay(spark):
    texts = [None, "", "Version 2.0. CC BY-NC 4.0", "on 2026-12-31 at 12:30", "1.2.3", "a @ b", "x" * 300_000, "1 2 3 4 5", "Mr and Mrs"]
    assert replaced(spark, texts) == texts
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "k").count() == 0


def test_different_entities_stay_different(spark):
    numbers = [f"{k:03d}-{k % 90 + 10}-{7 * k % 9000 + 1000}" for k in range(900)]
    (new,) = replaced(spark, [" and ".join(numbers * 2)])
    found = new.split(" and ")
    assert len(set(found)) == len(numbers) and found[:900] == found[900:] and not set(found) & set(numbers)
    # 676 names draw from 65,536 values, so some meet and are drawn again.
    names = [f"Mr. {a}{b}x" for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"]
    (new,) = replaced(spark, ["; ".join(names)])
    assert len(set(new.split("; "))) == len(names)


def test_more_short_numbers_than_half_their_values(spark):
    # Made-up numbers: 6,000 of 8 digits that begin with 1, and points that are no telephone number.
    numbers = [f"+1{k:03d} {j:04d}" for k in range(6) for j in range(1000)]
    (new, points) = replaced(spark, ["; ".join(numbers), "it won +15000 points"])
    assert len(set(new.split("; "))) == 6000 and points == "it won +15000 points"


def test_numbers_without_free_values_get_longer(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_DRAWS", 1)
    # Made-up entities: all values of a form that keeps its first digit.
    entities = spark.range(100).selectExpr("'card' AS kind", "concat('4', lpad(id, 2, '0')) AS entity")
    monkeypatch.setattr(surrogates, "_kind", lambda: F.lit("card"))
    found = surrogates.draw_stand_ins(entities.select("entity"), "k").collect()
    assert len({r.replacement for r in found}) == 100 and not {r.replacement for r in found} & {r.entity for r in found}


def test_greek_names_stay_greek(spark):
    (new,) = replaced(spark, ["κύριος Νίκος Παππάς"])  # a made-up person
    assert re.fullmatch(r"κύριος [Α-Ω][α-ως]+ρος [Α-Ω][α-ω]+", new)
