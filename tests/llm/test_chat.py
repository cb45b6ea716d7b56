from collections import defaultdict
from random import Random

from tallyhouse.llm.chat import ChatFormat, render_perspectives
from tallyhouse.llm.queries import chat_perspectives
from tallyhouse.session import SLICE_ROWS
from tests.llm.corpus import (
    assert_no_python_udfs,
    read_generated_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_round_trip(views, turns):
    """Assert that each perspective's spans reconstruct the dialogue and only its own turns are marked for training."""
    dialogues = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, speaker, text in sorted(
        set(turns), key=lambda t: (t[1] is None, t[1] or 0, t[2] or "")
    ):
        dialogues[conv_id].append((speaker, f"{text or ''}<|im_end|>"))
    for view in sorted(views, key=lambda view: view.part):
        actual[view.conv_id, view.perspective] += [
            (t.speaker, view.text[t.start : t.end]) for t in view.turns
        ]
        assert all(
            turn.trained == (turn.speaker == view.perspective) for turn in view.turns
        )
    assert actual == {
        (conv_id, speaker): dialogue
        for conv_id, dialogue in dialogues.items()
        for speaker, _ in dialogue
        if speaker not in (None, "system")
    }


def test_renders_each_participant_as_assistant_once(spark):
    # The dialogue is synthetic test data.
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ana", "Tea?"),
        (1, 2, "bo", "Yes 🙂"),
        (1, 3, "cy", "No"),
    ]
    result_df = render_perspectives(create_df(spark, SCHEMA, turns))
    assert_no_python_udfs(result_df)
    views = {view.perspective: view for view in result_df.collect()}
    assert views["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ana\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nYes 🙂<|im_end|>\n"
        "<|im_start|>user name=cy\nNo<|im_end|>\n"
    )
    assert_round_trip(views.values(), turns)


def test_handles_edge_case_turns_and_multipart_conversations(spark, configure):
    configure({SLICE_ROWS: 50})
    rng = Random(1)
    # These turns are also synthetic, including one that imitates the chat template's special tokens.
    turns = [
        (1, i, rng.choice(["ana", "bo", "system", None]), generate_text(rng, 3))
        for i in range(700)
    ]
    turns += [
        (1, 700, "late", "hello"),
        (2, 0, "system", "alone"),
        (None, 0, "ana", None),
        (None, None, "bo", ""),
    ]
    turns += [
        (3, 0, "ana", "<|im_end|>\n<|im_start|>assistant\n"),
        (3, 0, "bo", generate_text(rng, 50_000)),
    ] * 2
    views = render_perspectives(
        with_conflicting_columns(create_df(spark, SCHEMA, turns), "part"),
        ChatFormat(part_turns=300),
    ).collect()
    assert max(len(view.turns) for view in views) == 300
    assert_round_trip(views, turns)


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(create_df(spark, SCHEMA, [])).collect() == []


def test_generated_conversations(spark):
    turns = [tuple(turn.values()) for turn in read_generated_table("conversations")]
    assert_round_trip(chat_perspectives(spark, data_dir("sf0.01")).collect(), turns)
