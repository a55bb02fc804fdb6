"""Default run parameters of the standard reports.

The logs these jobs were written for are read at noon on 2025-12-29; the defaults describe that
snapshot. Every job takes its dates as arguments, so a scheduler passes its own run date.
"""

import datetime as dt

# Moment the logs were read, and the run date of the daily reports.
SNAPSHOT_NOW = dt.datetime(2025, 12, 29, 12, 0, 0)
RUN_DATE = dt.date(2025, 12, 29)
# The daily rollup reports yesterday.
REPORT_DAY = RUN_DATE - dt.timedelta(days=1)
# First day of the logs, for backfills.
FIRST_LOG_DAY = dt.date(2025, 10, 6)
# Range scored when backtesting alerts: the two weeks before the run date and the run date.
ALERT_FIRST_DAY = RUN_DATE - dt.timedelta(days=14)
ALERT_LAST_DAY = RUN_DATE
# First of the four weeks watched for slow drifts.
DRIFT_FIRST_DAY = dt.date(2025, 12, 1)
# Monday of the week whose users are scored for churn; the week after it is over at the snapshot.
CHURN_WEEK = dt.date(2025, 12, 15)
# The A/B experiment week (treatment starts 2025-12-01) and the A/A week before any treatment.
EXPERIMENT_FIRST_DAY = dt.date(2025, 12, 1)
EXPERIMENT_LAST_DAY = dt.date(2025, 12, 7)
AA_FIRST_DAY = dt.date(2025, 11, 24)
AA_LAST_DAY = dt.date(2025, 11, 30)
# Groups: 0-3 are experiment groups; 1 (control) vs 2 is the A/B pair; 2 vs 3 the A/A pair.
EXPERIMENT_GROUPS = [0, 1, 2, 3]
AB_CONTROL, AB_TREATMENT = 1, 2
AA_GROUP_A, AA_GROUP_B = 2, 3
# Treatment -> control map and tested pairs of the linearized-likes analysis.
LINEARIZED_CONTROL = {0: 0, 3: 0, 1: 1, 2: 1}
LINEARIZED_PAIRS = [(0, 3), (1, 2)]
SEED = 42
AA_SAMPLE_SIZE = 500
AA_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 1_000
ALPHA = 0.05
ALERT_COEF = 1.5
