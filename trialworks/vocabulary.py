"""Key columns, metric names and labels shared by result tables and text reports.

An *experiment* consists of repeated *trials*, each a seeded train/test split. A *run* is one
model in one trial, and the ``split`` column identifies the run's train or test set.
"""

RUN_KEY = ("experiment_id", "trial", "model")
SPLIT_KEY = (*RUN_KEY, "split")
RESULT_KEY = (*RUN_KEY, "metric")
# Grouping keys for a metric's values across trials: per model, and for all models combined.
SERIES_KEY = ("experiment_id", "model", "metric")
EXPERIMENT_METRIC_KEY = ("experiment_id", "metric")

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

# The two models being compared, and their titles in a report's run headings.
LOGISTIC = "LR"
TREE = "DT"
MODEL_TITLES = {LOGISTIC: "LOGISTIC REGRESSION", TREE: "DECISION TREE"}
MODELS = tuple(MODEL_TITLES)

# Per-run metrics, in the order they appear in a report.
MEASURES = ("accuracy", "roc_auc", "precision", "recall", "f1")
QUALITY_METRICS = tuple(
    f"{split}_{measure}" for measure in MEASURES for split in SPLITS
)
TEST_METRICS = tuple(f"{TEST}_{measure}" for measure in MEASURES)
RUN_METRICS = (*QUALITY_METRICS, "runtime_sec")
MODEL_STATS = ("model_intercept", "tree_depth", "num_nodes")
COEFFICIENTS = "model_coefficients"

# The headings of a report's summary blocks and the statistics they list per metric.
SUMMARY_HEADINGS = {model: f"{model} SUMMARY" for model in MODELS}
SUMMARY_STATS = ("min", "max", "avg", "std")
SUMMARY_CAPTIONS = tuple(
    f"{metric} - {stat}" for metric in RUN_METRICS for stat in SUMMARY_STATS
)

# Report block headings for jobs that use a fixed train/test split.
BASELINE = "BASELINE"
NORMALISED = "NORMALISED"
PCA = "PCA"
TREE_RESULTS = "DECISION TREE RESULTS"
VARIANTS = (BASELINE, NORMALISED, PCA, TREE_RESULTS)
