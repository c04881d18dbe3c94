"""Sums behind the least-squares fits of walk-forward validation."""

import datetime as dt

import numpy as np

from formcast.operators import validation as val


def test_fold_statistics_move_a_row_per_fold(spark, capsys):
    draw, start = np.random.default_rng(5), dt.date(2024, 1, 1)
    values = draw.normal(size=(600, len(val.DESIGN) + 1)).round(3)
    values[:, 6] = 0  # missing below
    days = draw.integers(0, 90, 600)
    rows = [(("pts", "reb")[i % 2], start + dt.timedelta(int(d)), *[None if c == 6 else float(x) for c, x in enumerate(v)])
            for i, (d, v) in enumerate(zip(days, values, strict=True))]
    cases = spark.createDataFrame(rows, f"stat string, game_date date, {', '.join(f'{c} double' for c in (*val.DESIGN, 'y'))}").repartition(3)
    grid = [(stat, fold, start + dt.timedelta(after)) for stat in ("pts", "reb") for fold, after in ((0, -1), (2, 30), (3, 60))]
    found = val.fold_statistics(cases, spark.createDataFrame(grid, "stat string, fold int, cutoff date"))
    got = {(r.stat, r.fold): r.xtx for r in found.collect()}
    assert set(got) == {(s, f) for s in ("pts", "reb") for f in (2, 3)}  # nothing to learn from before the first game
    for stat, fold, cutoff in grid:
        own = (np.arange(600) % 2 == ("pts", "reb").index(stat)) & (days <= (cutoff - start).days)
        z = np.column_stack([np.ones(own.sum()), values[own]])
        if own.any():
            np.testing.assert_allclose(got[stat, fold], (z.T @ z)[np.triu_indices(z.shape[1])], atol=1e-8)
    found.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert moved and not any("game_date" in line for line in moved)
