from tests.llm.texts import prose
from wardflow.llm.contamination import find_contamination

QUESTION = "A farmer in the north sells 12 kg of apples to Maria for 30 dollars and keeps 12 kg for the winter. How much does each kg cost?"
OTHER = "A farmer in the north sells 15 kg of apples to John for 45 dollars and keeps 15 kg for the winter. How much does each kg cost?"
MIXED = "A farmer in the north sells 15 kg of apples to John for 45 dollars and keeps 99 kg for the winter. How much does each kg cost?"


def test_exact_and_reparameterised_questions(spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (4, prose(40, 1)), (4, prose(40, 1))], "item_id long, text string")
    rows = [(10, f"{prose(50, 2)}. {QUESTION} {prose(50, 3)}"), (11, f"{prose(50, 4)}. {OTHER} {prose(9, 5)}"), (12, prose(300, 6)), (13, None), (14, ""), (None, QUESTION)]
    rows += [(15, prose(40, 1)), (15, prose(40, 1)), (16, f"{prose(20_000, 8)}. {QUESTION}"), (17, MIXED), (18, f"{prose(50, 9)}. {QUESTION} {prose(9, 5)}".upper())]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id): r.verbatim for r in find_contamination(docs, benchmark).collect()}
    assert found.pop((17, 1), False) is False  # one value that stands for two others
    assert found == {(10, 1): True, (11, 1): False, (15, 4): True, (16, 1): True, (18, 1): True}


def test_letter_case_does_not_matter(spark):
    names = "Yesterday Anna and Omar met Lena near Bergen while Hugo drove Ida from Narvik to see Emil. How many people met?"
    initials = "Point A lies on line Y and point O lies off it. Is A nearer to O than Y is to the plane A?"
    questions = {1: QUESTION, 2: names, 3: initials}
    benchmark = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    rows = [(10 * i + k, change(f"{prose(30, i)}. {q} {prose(30, 9 + i)}")) for i, q in questions.items() for k, change in enumerate((str.upper, str.lower, str.title))]
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i // 10) for i, _ in rows]


def test_one_odd_value_does_not_hide_a_question(spark):
    plain = "A farmer has 5 apples and 7 pears in the old barn behind the house. After 12 weeks all of the fruit is sold at the market in town. How much is left after 12 weeks?"
    benchmark = spark.createDataFrame([(1, plain)], "item_id long, text string")
    changed = {10: plain[::-1].replace("21", "31", 1)[::-1], 11: plain.replace("5 apples and 7", "6 apples and 6")}
    scattered = "Mix 12 g of salt with 12 g of lime and 12 g of ash"  # no part of it is long enough without a value
    benchmark = benchmark.union(spark.createDataFrame([(2, scattered)], benchmark.schema))
    changed |= {12: scattered.replace("12", "9"), 13: scattered.replace("12", "9", 1).replace("12", "8", 1)}
    docs = spark.createDataFrame([(i, f"{prose(30, i)}. {t} {prose(9, i + 50)}") for i, t in changed.items()], "doc_id long, text string")
    assert sorted(tuple(r) for r in find_contamination(docs, benchmark).select("doc_id", "item_id", "verbatim").collect()) == [(10, 1, False), (11, 1, False), (12, 2, False)]


def test_arithmetic_and_very_short_questions(spark):
    questions = ["Compute 12 + 7 * 3 - 45 / 9.", "Compute 12 + 7.", "12 + 7 = ?", "Who knew?", "3 + 14 - 15 + 92 - 65 + 35 - 89 + 79 - 32 + 38 = ?", "?"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = [(10 + i, f"{prose(30, i)}. {q} {prose(9, i)}") for i, q in enumerate(questions)]
    rows += [(20, "Compute 12 + 7 * 3 - 46 / 9."), (21, "The one who knew it left."), (22, "3 + 14 - 15 + 92 - 65 + 35 - 89 + 79 - 32 + 39 = ?"), (23, "Pages 12, 7 and 3")]
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    # The longer sums hold the shorter question "Compute 12 + 7" too.
    assert sorted((r.doc_id, r.item_id) for r in found if r.verbatim) == [(10, 0), (10, 1), (11, 1), (12, 2), (13, 3), (14, 4), (20, 1)]
    assert all(r.verbatim for r in found)


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string"), spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 0
