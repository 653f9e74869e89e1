"""Chat windows read back to the turns they were made from."""

import hashlib

from starforge.llm.chat import format_windows, read_back


def test_windows_read_back_each_turn_and_target_once(spark):
    # Made up: control strings, backslashes, nulls, long turns and a repeated row.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 2, "assistant", "a\\b <\\| <|"),
             (1, 3, "user", None), (1, 4, "assistant", "word " * 900), (1, 5, "assistant", "last"), (2, 0, None, "x"), (2, 0, None, "x"),
             (3, 0, "odd\nrole\\", ""), (None, 1, "assistant", "é")]
    df = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, window string")
    windows = format_windows(df, budget=200)
    assert windows.where("conv_id = 1").count() > 1
    found = {r.conv_id: r for r in read_back(windows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {t[0] for t in turns}:
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        targets = "".join(t for r, t in own if r == "assistant")
        got = found[conv]
        assert (got.n_turns, got.turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got.loss_chars, got.loss_sha256) == (len(targets), sha(targets))
    assert read_back(format_windows(df.limit(0))).count() == 0


def test_every_window_has_the_system_turn_and_history_while_they_fit(spark):
    # Made up: a system turn of over half the budget, then short questions and answers.
    rules = "rule " * 120
    turns = [(1, 0, "system", rules), *((1, i, "user" if i % 2 else "assistant", f"{'word ' * 10}{i}") for i in range(1, 21))]
    windows = format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=200).collect()
    assert len(windows) > 2
    for w in windows:
        shown = w.text.split("<|im_start|>")[1:]
        assert shown[0] == f"system\n{rules}<|im_end|>\n"
        assert sum(4 + len(t.split("\n", 1)[1].removesuffix("<|im_end|>\n").split()) for t in shown) <= 200
        assert w.window == 0 or not w.spans[1].new
