"""Default input and output paths for jobs."""

RAW_PATH = "data/raw_impressions"
FEATURES_PATH = "data/features"
REGISTRY_PATH = "data/registry"
SCORES_PATH = "data/scores"
DECISIONS_PATH = "data/decisions"
DRIFT_REPORT_PATH = "data/drift_report"


def get_quarantine_path(output_path: str) -> str:
    """Return the default quarantine path for a job's rejected rows."""
    return f"{output_path.rstrip('/')}_rejected"
