"""Category validity, label sources, their priority and the review queue."""

from __future__ import annotations

from tallyspark.operators import labels, statements
from tests.builders import HEADER, answers, categories, files, lines, merchant_labels, overrides


def test_answers_are_trimmed_and_lower_cased_then_matched_exactly(spark):
    a = answers(spark, [
        (1, "m1", "dining", None, 5), (2, "m2", " Dining ", None, 5), (3, "m3", "car", None, 5),
        (4, "m4", "(", None, 5), (5, "m5", "", None, 5), (6, "m6", "no category", None, 5),
        (7, "m7", "Category: dining", None, 5), (8, "m8", "DINING", None, 5),
        (9, "m9", "dining", "timeout", 1), (10, "m9", "travel", None, 9), (11, "m9", "home", None, 9),
    ])
    got = {r.business_or_person: (r.category, r.answer_id, r.n_calls)
           for r in labels.accepted_answers(a, categories(spark)).collect()}
    assert got == {"m1": ("dining", 1, 1), "m2": ("dining", 2, 1), "m8": ("dining", 8, 1),
                   "m9": ("travel", 10, 3)}


def test_latest_valid_override_wins_and_junk_is_ignored(spark):
    o = overrides(spark, [(1, "m", "Travel\t", 1), (2, "m", "  Home", 2), (3, "m", "not a label", 3),
                          (4, "m", "", 4), (5, "n", "dining", 1), (6, "n", "pet care", 1)])
    got = {r.business_or_person: r.category
           for r in labels.override_labels(o, categories(spark)).collect()}
    assert got == {"m": "home", "n": "pet care"}


def test_map_keeps_first_valid_label_and_lookup_keeps_row_count(spark):
    m = merchant_labels(spark, [(1, "shop ", "Car"), (2, "shop ", " Dining"), (3, "shop ", "home"),
                                (4, "shop ", "dining"), (5, None, "travel")])
    got = {r.business_or_person: (r.category, r.n_labels)
           for r in labels.map_labels(m, categories(spark)).collect()}
    assert got == {"shop ": ("dining", 2), "": ("travel", 1)}
    conflicts = labels.label_conflicts(m, categories(spark)).collect()
    assert [(c.business_or_person, c.labels, c.chosen) for c in conflicts] == [
        ("shop ", ["dining", "home"], "dining")]


def test_priority_and_review_reasons(spark):
    f = files(spark, [("a.csv", HEADER)])
    r = lines(spark, [
        ("a.csv", 2, "2024-05-01", "1", "OVR", "x", "1.00", None),
        ("a.csv", 3, "2024-05-01", "1", "MAP", "x", "1.00", None),
        ("a.csv", 4, "2024-05-01", "1", "CLS", "x", "1.00", None),
        ("a.csv", 5, "2024-05-01", "1", "FAIL", "x", "1.00", None),
        ("a.csv", 6, "2024-05-01", "1", "BAD", "x", "1.00", None),
        ("a.csv", 7, "2024-05-01", "1", "NEW", "x", "1.00", None),
    ])
    clean = statements.clean_statements(f, r)
    m = merchant_labels(spark, [(1, "ovr", "home"), (2, "map", "travel")])
    o = overrides(spark, [(1, "ovr", "Dining", 1)])
    a = answers(spark, [(1, "map", "home", None, 0), (2, "cls", "learning", None, 0),
                        (3, "fail", None, "boom", 0), (4, "bad", "car", None, 0)])
    cats = categories(spark)
    got = {x.business_or_person: (x.category, x.source, x.reason)
           for x in labels.merchant_categorization(clean, m, a, o, cats).collect()}
    assert got == {"ovr": ("dining", "override", None), "map": ("travel", "map", None),
                   "cls": ("learning", "classifier", None), "fail": (None, "pending", "failed"),
                   "bad": (None, "pending", "invalid"), "new": (None, "pending", "unasked")}
    queue = {x.business_or_person for x in labels.review_queue(clean, m, a, o, cats).collect()}
    assert queue == {"fail", "bad", "new"}
    requests = {x.business_or_person for x in labels.classifier_requests(clean, m, o, cats).collect()}
    assert requests == {"cls", "fail", "bad", "new"}


def test_one_request_per_merchant_however_many_rows(spark):
    f = files(spark, [("a.csv", HEADER), ("b.csv", HEADER)])
    items = [(fn, i, "2024-05-01", "1", f"NEWSHOP #{i}", "x", f"{i}.00", None)
             for fn in ("a.csv", "b.csv") for i in range(2, 52)]
    clean = statements.clean_statements(f, lines(spark, items))
    reqs = labels.classifier_requests(clean, merchant_labels(spark, []),
                                      overrides(spark, []), categories(spark)).collect()
    assert [(q.business_or_person, q.description, q.n_rows) for q in reqs] == [
        ("newshop ", "newshop #10", 100)]


def test_membership_check_flags_fixable_labels(spark):
    m = merchant_labels(spark, [(1, "a", "dining"), (2, "b", " Dining"), (3, "c", "car"),
                                (4, "d", "HOME\t")])
    got = {r.label_id: r.fixable for r in labels.label_membership(m, categories(spark)).collect()}
    assert got == {2: True, 3: False, 4: True}
