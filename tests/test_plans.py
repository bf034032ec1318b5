"""Plan shape: no row-at-a-time Python and no cartesian products in the batch jobs."""

import os

import pytest


def test_decoder_parses_each_payload_once(spark, data_dir):
    from courierlake.plans.landed import Landed

    df = Landed(spark, os.path.join(data_dir, "sf0.001")).valid_pings()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # One strict parse plus one retry for payloads carrying a bare NaN.
    assert plan.count("parseJson") == 2
