"""Training-data operators over text corpora: URL and quality filters, near-duplicate removal,
benchmark decontamination, secret scans, language identification, language-model scores, token
counts, byte-pair encoding and chat formatting.

Each module holds one operator; ``queries`` applies them to a folder of tables. Nothing else in
the library imports this subpackage.
"""
