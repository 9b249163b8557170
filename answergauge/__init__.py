"""Spark jobs that compute quality analytics for a question-answering product.

Four raw sources (answer events, feedback, users and workspaces) are cleaned, joined at
event grain, validated, and published as marts for Product, Customer Success and Leadership.
"""

__version__ = "0.1.0"
