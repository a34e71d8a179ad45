"""Nested k-means, constant-Q notes, rules from a decision tree and WAV files."""

import struct

import numpy as np
import pytest

from ridgeline.operators import bands, cluster
from ridgeline.plans import audio
from ridgeline.plans.vectors import choose_cluster_count
from ridgeline.sources.wave import pcm_samples


def test_costs_never_rise_and_one_cluster_has_the_mean(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(c, 0.3, (40, 3)) for c in (0, 5, 9)] + [np.zeros((3, 3))]).round(3)
    (tmp_path / "points.txt").write_text("\n".join(" ".join(map(str, p)) for p in x) + "\n\n")
    rows = choose_cluster_count(spark, str(tmp_path / "points.txt"), 5, f"{tmp_path}/out").collect()
    costs = [r.cost for r in rows]
    assert [r.k for r in rows] == [1, 2, 3, 4, 5] and {r.n_points for r in rows} == {123}
    assert costs[0] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum())
    assert all(b <= a for a, b in zip(costs, costs[1:])) and costs[2] < costs[0] / 50
    saved = spark.read.parquet(f"{tmp_path}/out/centres")
    for k in (2, 4):
        centres = np.array([r.centre for r in saved.where(f"k = {k}").collect()])
        assert costs[k - 1] == pytest.approx(((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())


def test_equal_points_and_no_points(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "features array<double>")
    assert [c for _, c in cluster.nested_kmeans(same, "features", 3)] == [0.0, 0.0, 0.0]
    assert cluster.nested_kmeans(same.where("false"), "features", 3) == []


def test_a_sine_has_most_energy_at_its_note_in_every_octave(spark):
    rate, notes = 4000.0, (0, 7, 12, 24, 31, 45)
    t = np.arange(12000)
    rows = [(i, int(p), float(a)) for i, n in enumerate(notes) for p, a in zip(t, 0.5 * np.sin(2 * np.pi * 110 * 2 ** (n / 12) * t / rate))]
    got = bands.note_energies(spark.createDataFrame([(*r, rate) for r in rows], "clip_id long, pos long, amp double, sample_rate double"), block=1000).toPandas()
    assert len(got) == len(notes) * len(bands.note_frequencies(rate))
    best = got.loc[got.groupby("clip_id")["energy"].idxmax()].sort_values("clip_id")
    assert tuple(best["note"]) == notes
    # one note, summed directly
    f, width = 110.0, round(rate / (110.0 * (2 ** (1 / 12) - 1)))
    x = np.array([a for i, _, a in rows if i == 1]) * np.exp(-2j * np.pi * f * t / rate)
    want = np.mean([abs(2 / width * x[k : k + width].sum()) ** 2 for k in range(0, len(t), width)])
    assert got[(got.clip_id == 1) & (got.note == 0)]["energy"].item() == pytest.approx(want, abs=2e-9)


def test_rules_cover_every_clip_once_and_beat_the_most_common_label(spark, medium, tmp_path):
    rules = [r.asDict() for r in audio.cry_laugh_rules(spark, medium, out_dir=str(tmp_path)).collect()]
    clips = [r.asDict() for r in audio.features(spark, medium).where("label is not null and crossing_rate is not null and lpc1 is not null").collect()]
    inside = lambda x, low, high: (low is None or x > low) and (high is None or x <= high)
    for rule in rules:
        own = [c["label"] for c in clips if inside(c["crossing_rate"], rule["crossing_above"], rule["crossing_up_to"])
               and inside(c["lpc1"], rule["lpc1_above"], rule["lpc1_up_to"])]
        assert (rule["n_clips"], rule["n_correct"]) == (len(own), own.count(rule["label"])) and len(own) >= 2
        assert rule["label"] == min(set(own), key=lambda v: (-own.count(v), v))
    labels = [c["label"] for c in clips]
    assert sum(r["n_clips"] for r in rules) == len(clips)
    assert sum(r["n_correct"] for r in rules) > max(labels.count(v) for v in set(labels))
    assert (tmp_path / "report").is_dir() and (tmp_path / "tree").is_dir()


def test_samples_are_found_behind_other_chunks():
    data = np.array([1, -32767, 5], "<i2").tobytes()
    form = struct.pack("<4sIHHIIHH", b"fmt ", 16, 1, 1, 8000, 16000, 2, 16)
    other = struct.pack("<4sI", b"LIST", 3) + b"abc\0"
    content = b"RIFF\0\0\0\0WAVE" + other + form + other + struct.pack("<4sI", b"data", 100) + data
    rate, samples = pcm_samples(content)
    assert (rate, samples.tolist()) == (8000, [1, -32767, 5])
    with pytest.raises(ValueError):
        pcm_samples(b"RIFF")
