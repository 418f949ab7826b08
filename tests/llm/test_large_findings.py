"""Test that results are unchanged when findings are too large to broadcast. All credentials are fake."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import replace_random_words, make_docs_df, generate_text
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.secrets import find_secrets, redact_secrets


@pytest.mark.parametrize(
    "operator", [remove_repeats, drop_near_duplicates, find_secrets, redact_secrets]
)
def test_results_do_not_depend_on_join_strategy(spark, request, operator):
    rows = [(i, generate_text(i, 200)) for i in range(40)]
    rows += [
        (40, generate_text(1, 200)),
        (41, replace_random_words(generate_text(2, 200), 1, 1)),
        (42, f"{generate_text(3, 60)} token=madeup_token"),
    ]
    rows += [
        rows[4],
        rows[42],
        (43, None),
        (44, ""),
        (None, generate_text(5, 200)),
        (None, "passwd: madeup_word"),
    ]
    docs = make_docs_df(spark, rows)
    expected = operator(docs).collect()
    request.getfixturevalue("large_tables")
    assert_rows_equal(operator(docs), expected)
