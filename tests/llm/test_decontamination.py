"""Tests that decontamination flags verbatim and reparameterised benchmark questions, but not merely similar text.

The benchmark questions are synthetic.
"""

from lesionlake.llm.decontamination import (
    ContaminationSettings,
    find_leaks,
    flag_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_prose
from tests.samples import make_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} on the way home. If {} then walks another {} {} together with {}, "
    "how far has the first of them gone in all?"
).format


def test_flags_contamination_without_false_positives(spark):
    original = QUESTION_TEMPLATE("Ada", 3, "km", "Boris", "Ada", 4, "km", "Boris")
    names = "Ada Boris Chen Dara Emil Fay Gus Hana Ivo"
    items = [
        (1, original),
        (2, generate_prose(1, 40)),
        (3, "Which gas do plants need?"),
        (4, "Why not?"),
        (5, names),
    ]
    cases = [
        (original, 1, False),
        (original.upper().replace(" ", "\n  "), 1, False),
        (original.lower().replace(",", " —").replace("?", "”"), 1, False),
        (
            QUESTION_TEMPLATE(
                "Chen", "1,250.5", "miles", "Dara", "Chen", "twelve", "miles", "Dara"
            ),
            1,
            True,
        ),
        (
            QUESTION_TEMPLATE("Chen", 7, "miles", "Dara", "Emil", 9, "hours", "Fay"),
            None,
            None,
        ),
        (generate_prose(1, 30), 2, False),
        (generate_prose(1, 10), None, None),
        ("which gas do plants need", 3, False),
        ("Which gas do plants make? Why not?", None, None),
        (names, 5, False),
        ("Jo Kim Lu Max Nia Oz Pia Quin Ray", None, None),
        *((generate_prose(seed, 300), None, None) for seed in range(10, 60)),
    ]
    docs = documents(
        spark,
        [
            f"{generate_prose(2, 20)} {text} {generate_prose(3, 20)}"
            for text, *_ in cases
        ],
    )
    flagged = flag_contaminated(docs, make_dataframe(spark, items, BENCHMARK_SCHEMA))
    expected = [
        (doc_id, item_id is not None, item_id, reparameterised)
        for doc_id, (_, item_id, reparameterised) in enumerate(cases)
    ]
    assert_same_rows(
        flagged.select("doc_id", "contaminated", "item_id", "reparameterised"), expected
    )


def test_searches_full_documents_and_discards_bitmap_false_positives(
    spark, without_broadcasts
):
    first_half = "one small step for a"
    second_half = "test and nothing more"
    items = [(item_id, generate_prose(item_id, 20)) for item_id in range(30)] + [
        (30, f"{first_half} {second_half}")
    ]
    texts = [
        f"{generate_prose(4, 20)} {generate_prose(99, 60_000)} {generate_prose(5, 20)}",
        first_half,
        second_half,
    ]
    docs = make_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(1)
    leaks = find_leaks(
        docs,
        make_dataframe(spark, items, BENCHMARK_SCHEMA),
        ContaminationSettings(bitmap_power=2),
    )
    assert_same_rows(leaks, [(0, 4, 20, 1.0, False), (0, 5, 20, 1.0, False)])
    assert find_leaks(docs, make_dataframe(spark, [], BENCHMARK_SCHEMA)).collect() == []
