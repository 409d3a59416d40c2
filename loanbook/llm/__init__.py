"""Text corpus preprocessing for language-model training.

| Module | Purpose |
| --- | --- |
| `extraction` | Extract the main text from web pages |
| `language` | Identify each document's language |
| `quality` | Score document quality with a trained classifier |
| `jaccard` | Find similar pairs and near-duplicate clusters |
| `decontamination` | Detect benchmark items that leaked into documents |
| `secret_scan` | Detect credentials, including in nested encodings |
| `chat` | Repair conversations and render them as training text |
| `token_files` | Write token ids to compact binary files |
| `packing` | Pack token ids into fixed-length sequences |
| `search` | Find exact nearest neighbours by inner product |

Spark handles partitioning, shuffles and joins; within each task, numpy processes one bounded batch at a time.
Text is never truncated, so a task's memory use scales with its longest text.
"""
