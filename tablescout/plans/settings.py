"""Settings of the jobs in ``tablescout.plans``: the installation's owners, name rules, model
and retrieval parameters. Pass other values to the operators to profile another catalog."""

# Owners counted by the owner inventory.
INVENTORY_OWNERS = ("APPS", "GL", "AP", "AR", "INV", "ONT", "PO", "PA", "HR", "PAY", "OTL",
                    "HXT", "OKL", "OKC", "FA", "BOM", "VSCON")

# Owners whose tables the catalog extract keeps.
EXTRACT_OWNERS = ("APPS", "GL", "AP", "AR", "INV", "ONT", "PO", "PA", "HR", "HXT", "OKL",
                  "OKC", "FA", "BOM", "VSCON")

# Scratch tables the extract drops: this owner, names LIKE this pattern.
TEMP_OWNER = "GL"
TEMP_PATTERN = "XLA_GLT_%"

# The owner whose tables the listing and category reports cover.
REPORT_OWNER = "GL"

# Table name categories: (LIKE pattern, label), first match wins; then the default label.
CATEGORY_RULES = (
    ("XLA_GLT_%", "XLA Temp Tables"),
    ("XLA_%", "XLA Other"),
    ("%$%", "System/IOT Tables"),
    ("SYS_%", "System Tables"),
)
DEFAULT_CATEGORY = "Real GL Tables"

# Retrieval: hits per question, hits of the load verification probe, and its text.
HITS_PER_QUESTION = 8
VERIFY_HITS = 5
VERIFY_PROBE = "gl periods open closed status"
SIMILAR_TABLES = 5

# A question whose nearest table is at least this far (cosine distance) is a retrieval gap.
GAP_DISTANCE = 0.9

# Messages of history the chat page sends with a question.
HISTORY_MESSAGES = 10

# The stored collection's embedding model and vector size.
VECTOR_MODEL = "text-embed-small-384"
VECTOR_DIM = 384

# IVF index: cells, and how many cells and candidates a query probes at least.
IVF_CELLS = 64
IVF_PROBES = 8
IVF_MIN_CANDIDATES = 256

# Model input window in words; later words cannot affect an embedding.
MODEL_MAX_TOKENS = 256

# Reports limited to a top list.
TOP_REPORT_ROWS = 20

# Words in one part of a table document, when tables are searched by their parts.
PART_WORDS = 200

# System prompt parts wrapped around the retrieved table definitions.
PROMPT_PREAMBLE = "You write SQL for one installation."
PROMPT_GROUNDING = "Use only the tables below."
PROMPT_FALLBACK = "If none fit, ask which module is meant."

# Largest answer the generator may return, in tokens.
ANSWER_MAX_TOKENS = 2048
