"""Test conversation repair against exhaustive search and a row-by-row reference. All conversations are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spate.llm.conversations import repair_conversations, transcript_digests
from spate.llm.turn_grammar import START_SYMBOLS, EditCosts, parse_cells, build_row_cell
from spate.runtime import materialize
from tests.llm import brute
from tests.llm.corpus import CONFLICTING_COLUMNS, sorted_rows

_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
_ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "", None]


def _make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA)
    )
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def _best_complete_repair(cell):
    return min(cell[symbol] for symbol in START_SYMBOLS if symbol in cell)


def _brute_force_min_cost(rows, costs):
    """Find the minimum-cost repair by trying every edit on every row, with up to two insertions per gap."""
    inserts = [
        (len(roles) * costs.insert, len(roles) * "I", roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for initial, error in rows:
        penalty = costs.truncated * (error == "truncated")
        retain_edits = [
            (penalty, "K", initial),
            (penalty + costs.rerole, "R", "u"),
            (penalty + costs.rerole, "R", "a"),
        ]
        choices += [
            [(costs.delete, "D", ""), *([] if error == "blank" else retain_edits)],
            inserts,
        ]
    return min(
        (sum(edit_costs), "".join(edit_codes))
        for edit_costs, edit_codes, roles in (
            zip(*edits) for edits in product(*choices)
        )
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=1, insert=1, truncated=0)]
)
def test_chart_parser_finds_min_cost_repair(costs):
    row_types = list(product("suat", [None, "truncated", "blank"]))
    for rows in [
        *product(row_types, repeat=1),
        *product(row_types, repeat=2),
        *list(product(row_types, repeat=3))[::173],
    ]:
        assert _best_complete_repair(
            parse_cells([build_row_cell(*row, 1, costs) for row in rows])
        ) == _brute_force_min_cost(rows, costs)


def test_blockwise_parse_matches_full_parse():
    rng = random.Random(2)
    for _ in range(40):
        initials, errors = rng.choices("suuaat", k=15), rng.choices(
            [None, None, None, "truncated", "duplicate"], k=15
        )
        cells = [build_row_cell(*row, 1, EditCosts()) for row in zip(initials, errors)]
        assert parse_cells(
            [parse_cells(cells[start : start + 4]) for start in range(0, 15, 4)]
        ) == parse_cells(cells)
        assert _best_complete_repair(parse_cells(cells)) == brute.min_cost_edits(
            initials, errors
        )


def test_repairs_conversations_of_any_length(spark):
    rng = random.Random(3)

    def random_turn(index):
        texts = [
            f"Line {index}.",
            f"Wörd {index}?\n ",
            f"cut {index}",
            "Again!",
            "Again!",
            " \t",
            "",
            None,
        ]
        return (
            rng.choice([index] * 8 + [index + 2, None]),
            rng.choice(_ROLES),
            rng.choice(texts[:3] * 3 + texts),
        )

    conversations = {
        conv_id: [random_turn(i) for i in range(rng.randint(1, 12))]
        for conv_id in range(200)
    }
    conversations[-1] = [random_turn(i) for i in range(700)]
    conversations[None] = [(5, "assistant", "x" * 300_000 + "."), (None, None, None)]
    conversations[2**62] = [(-3, "user", "Same.")] * 100 + [
        (2**40, "assistant", "Done.")
    ]
    conversations[300] = [(None, "user", "")]
    conversations[301] = [
        (0, "system", "Rules."),
        (1, "user", "Hi!"),
        (2, "assistant", "Hi!"),
    ]
    result = repair_conversations(
        _make_conversations_df(
            spark,
            [
                (conv_id, *row)
                for conv_id, rows in conversations.items()
                for row in rows
            ],
        )
    )
    turns_df = materialize(result.turns)

    expected = {
        conv_id: brute.repair_conversation(rows)
        for conv_id, rows in conversations.items()
    }
    assert expected[300][0] == (0, 1, 0, 0, 0, 4, "D") and expected[301][0] == (
        0,
        0,
        0,
        0,
        0,
        0,
        "KKK",
    )
    assert sorted_rows(result.report.collect()) == sorted_rows(
        (conv_id, *repair[0]) for conv_id, repair in expected.items()
    )
    assert sorted_rows(
        turns_df.select("conv_id", "turn", "role", "text").collect()
    ) == sorted_rows(
        (conv_id, turn, *row)
        for conv_id, repair in expected.items()
        for turn, row in enumerate(repair[1])
    )
    assert dict(transcript_digests(turns_df).collect()) == {
        conv_id: brute.transcript_digest(repair[1])
        for conv_id, repair in expected.items()
        if repair[1]
    }
    retained_df = turns_df.where(f"conv_id = {2**62}").select("original_turn", "edit")
    assert sorted(retained_df.collect()) == [(-3, "K"), (2**40, "K")]


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)


def test_empty_input_returns_empty_report_and_turns(spark):
    result = repair_conversations(_make_conversations_df(spark, []))
    assert result.report.collect() == result.turns.collect() == []
