import numpy as np
import pytest
from support import assert_matches_sql

from ridgeline.operators import signals as sg
from ridgeline.plans import audio as A

ORACLE = ["zero_crossings", "clip_autocorrelation", "frame_energy", "clip_spectrum", "spectral_shape",
          "spectral_rolloff", "spectral_flux", "spectral_peaks", "beat_features", "clip_features"]


@pytest.mark.parametrize("name", ORACLE)
def test_audio_features_match_sql(spark, medium, name):
    assert_matches_sql(getattr(A, name)(spark, medium), medium, getattr(A, name.upper() + "_SQL"))


def _samples(spark, rows):
    return sg.clean_samples(spark.createDataFrame(rows, "clip_id long, pos long, amp double"))


def test_alternating_clip_examples(spark):
    s = _samples(spark, [(1, 0, 1.0), (1, 1, -1.0), (1, 2, 1.0), (1, 3, -1.0), (1, 3, -1.0), (1, 4, float("nan"))])
    z = sg.zero_crossings(s).first()
    assert (z.n_samples, z.crossings) == (4, 3)
    ac = {r.lag: (r.r, r.rn) for r in sg.autocorrelation(s).collect()}
    assert ac[0] == (4.0, 1.0) and ac[1] == (-3.0, -0.75) and ac[8] == (0.0, 0.0)
    fe = sg.frame_energy(s).first()
    assert (fe.rms, fe.low_energy_share) == (1.0, 0.0)


def test_crossings_and_lags_span_block_edges(spark):
    rng = np.random.default_rng(1)
    pos = np.sort(rng.choice(3 * 4096, 2000, replace=False))
    amp = rng.normal(size=pos.size)
    s = _samples(spark, [(7, int(p), float(a)) for p, a in zip(pos, amp)])
    orig = sg.BLOCK
    sg.BLOCK = 256
    try:
        z = sg.zero_crossings(s).first()
        ac = {r.lag: r.r for r in sg.autocorrelation(s).collect()}
    finally:
        sg.BLOCK = orig
    assert z.crossings == int(np.sum((amp[1:] >= 0) != (amp[:-1] >= 0)))
    dense = dict(zip(pos.tolist(), amp.tolist()))
    for lag in range(9):
        want = sum(a * dense[p + lag] for p, a in dense.items() if p + lag in dense)
        assert ac[lag] == pytest.approx(want, abs=1e-9)


def test_spectrum_of_a_cosine_peaks_at_its_bin(spark):
    rows = [(3, n, float(np.cos(2 * np.pi * 8 * n / 256))) for n in range(256)]
    spec = sg.spectra(_samples(spark, rows)).first()
    assert int(np.argmax(spec.magnitudes)) == 8
    assert spec.magnitudes[8] == pytest.approx(128.0)


def test_cross_validation_and_classification_run(spark, medium):
    cv = A.audio_cross_validation(spark, medium)
    assert cv.count() > 0
    assert set(r.prediction for r in cv.collect()) <= {"cry", "laugh"}
    A.classify_clips(spark, medium).collect()


def test_folds_are_dealt_in_turn_within_each_label(spark):
    clips = [(i, "cry" if i % 3 else "laugh") for i in range(40)]
    got = {(r.label, r.clip_id): r.fold for r in A.with_folds(
        spark.createDataFrame(clips, "clip_id long, label string").repartition(7), 4).collect()}
    for label in ("cry", "laugh"):
        ids = sorted(i for i, x in clips if x == label)
        assert [got[label, i] for i in ids] == [n % 4 for n in range(len(ids))]
