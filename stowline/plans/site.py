"""Bucket, host and clock configuration for the built-in queries."""

CODE_HOST = "code.example"

VAULT_BUCKET = "vault.example"
MIRROR_BUCKET = "mirror.example"
GRAPH_SET_BUCKET = "graphs.example"
VAULT_URI = f"s3://{VAULT_BUCKET}"
STAGING_FOLDER = "s3://staging.example/loads/"

BASE_IRI = "http://base.example/"
VOCABULARY = "http://vocab.example/"
GRAPH_PREFIX = "http://graph.example/"

LOADER_ROLE = "role/bulk-loader"
LOADER_REGION = "us-east-1"

MAIN_BRANCH = "main"
REPOSITORY_FOLDER = "s3://lake.example/"

# 2025-07-01 00:00:00 UTC. A fixed clock keeps ages and durations reproducible.
NOW = 1751328000
# 2025-05-01 00:00:00 UTC. Models are trained on jobs before this cutoff and evaluated on the rest.
TRAINING_ENDS = 1746057600


def vocabulary_term(name: str) -> str:
    """Return the IRI term for a name in the site's vocabulary."""
    return f"<{VOCABULARY}{name}>"
