"""Test preference pair formatting against hand-computed results. All turns are synthetic."""

import os
import random

from macroloom.llm.chat import SIDES, ChatTemplate, format_preferences
from tests.llm.corpus import make_df, generate_prose, with_extra_columns

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(
    before_role="", after_role=":", end_of_turn=";", trained_roles=("a",)
)


def make_pair_rows(pair_id, chosen: str, rejected: str) -> list[tuple]:
    """Build turn rows from two conversations, each written as ``role:text role:text``."""
    return [
        (pair_id, side, turn_index, *turn.split(":"))
        for side, turns in zip(SIDES, (chosen, rejected))
        for turn_index, turn in enumerate(turns.split())
    ]


def extract_trained_text(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_spans"]]


def test_common_prefix_is_rendered_once_as_prompt(spark):
    rows = [
        *make_pair_rows(1, "u:hi a:yo u:2+2 a:4", "u:hi a:yo u:2+2 a:44"),
        *make_pair_rows(2, "u:😀 a:é😀 u:ok a:bye", "u:😀 a:no u:ok a:bye"),
        *make_pair_rows(3, "u:hi a:yo", "u:hi a:yo"),
        *make_pair_rows(4, "u:hi a:yo", "u:hi"),
        *make_pair_rows(5, "u:hi", "a:hi"),
        *make_pair_rows(None, "u:hi a:", ""),
    ]
    actual = {
        row.pair_id: (*row[1:6], *(extract_trained_text(row, side) for side in SIDES))
        for row in format_preferences(
            make_df(spark, rows, TURNS_SCHEMA), MINIMAL_TEMPLATE
        ).collect()
    }
    assert actual == {
        1: (3, True, "u:hi;a:yo;u:2+2;", "a:4;", "a:44;", ["4;"], ["44;"]),
        2: (
            *(1, True, "u:😀;", "a:é😀;u:ok;a:bye;", "a:no;u:ok;a:bye;"),
            *(["é😀;", "bye;"], ["no;", "bye;"]),
        ),
        3: (2, False, "u:hi;a:yo;", "", "", [], []),
        4: (1, True, "u:hi;", "a:yo;", "", ["yo;"], []),
        5: (0, True, "", "u:hi;", "a:hi;", [], ["hi;"]),
        None: (0, True, "", "u:hi;a:;", "", [";"], []),
    }


def test_handles_nulls_duplicates_ties_and_column_name_collisions(spark, tokenizer):
    rows = [
        (1, "chosen", None, None, None),
        (1, "rejected", 0, "", ""),
        *[(1, "chosen", 1, "a", "y"), (1, "chosen", 1, "a", "x")] * 2,
        (1, "rejected", 1, "a", "x"),
        (1, None, 2, "a", "no side"),
        (2, "draft", 0, "a", "other side"),
    ]
    turns = with_extra_columns(
        make_df(spark, rows, TURNS_SCHEMA), "chosen", "prompt", "part", "pair"
    )
    (row,) = format_preferences(turns, MINIMAL_TEMPLATE).collect()
    assert (row.prompt, row.chosen, row.rejected) == (":;a:x;", "a:y;", "")
    assert format_preferences(turns.limit(0), tokenizer=tokenizer).collect() == []


def test_returns_one_row_per_pair_regardless_of_turn_numbers(spark):
    chosen = [f"{'ua'[turn_index % 2]}:{turn_index}" for turn_index in range(5000)]
    rejected = [*chosen[:1025], "a:wrong", *chosen[1026:4500]]
    sparse_rows = [
        (*row[:2], 1000 * (row[2] + 1), *row[3:])
        for row in make_pair_rows(2, "u:? a:x", "u:? a:y")
    ]
    turns = make_df(
        spark,
        make_pair_rows(1, " ".join(chosen), " ".join(rejected)) + sparse_rows,
        TURNS_SCHEMA,
    )
    sections = (chosen[:1025], chosen[1025:], rejected[1025:])
    assert [
        row[:6] for row in sorted(format_preferences(turns, MINIMAL_TEMPLATE).collect())
    ] == [
        (1, 1025, True, *(";".join(section) + ";" for section in sections)),
        (2, 1, True, "u:?;", "a:x;", "a:y;"),
    ]


def test_random_pairs_match_turn_by_turn_comparison(spark):
    rng = random.Random(0)
    pairs = [
        [rng.choices(["u:x", "a:x", "a:xy"], k=rng.randint(1, 5)) for _ in SIDES]
        for _ in range(300)
    ]
    rows = [
        row
        for n, sides in enumerate(pairs)
        for row in make_pair_rows(n, *map(" ".join, sides))
    ]
    actual = sorted(
        format_preferences(
            make_df(spark, rows, TURNS_SCHEMA), MINIMAL_TEMPLATE
        ).collect()
    )
    for row, sides in zip(actual, pairs, strict=True):
        prefix_len = len(os.path.commonprefix(sides))
        assert row.prompt == "".join(f"{turn};" for turn in sides[0][:prefix_len])
        for side, turns in zip(SIDES, sides):
            assert row[side] == "".join(f"{turn};" for turn in turns[prefix_len:])
            assert extract_trained_text(row, side) == [
                f"{t[2:]};" for t in turns[prefix_len:] if t[0] == "a"
            ]


def test_loss_masks_cover_exactly_the_assistant_responses(spark, tokenizer, library):
    responses = {
        "chosen": "Sure <|endoftext|> 😀",
        "rejected": generate_prose(0, 20_000),
    }
    rows = [
        (pair_id, side, turn_index, role, text)
        for pair_id in range(2)
        for side, response in responses.items()
        for turn_index, (role, text) in enumerate(
            [
                ("user", "Help?"),
                ("assistant", response),
                ("user", "Thanks"),
                ("assistant", "Bye"),
            ]
        )
    ]
    actual = format_preferences(
        make_df(spark, rows, TURNS_SCHEMA), tokenizer=tokenizer
    ).collect()
    assert len(actual) == 2
    for row in actual:
        assert (
            row.prompt
            == "<|user|>\nHelp?<|endoftext|>"
            == library.decode(row.prompt_ids, False)
        )
        for side, response in responses.items():
            ids, mask = row[f"{side}_ids"], row[f"{side}_mask"]
            trained_ids = [
                id_ for id_, is_trained in zip(ids, mask, strict=True) if is_trained
            ]
            assert library.decode(ids, False) == row[side]
            assert (
                library.decode(trained_ids, False)
                == f"{response}<|endoftext|>Bye<|endoftext|>"
            )
            assert ids.count(50256) == 3
