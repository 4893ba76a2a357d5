"""Text corpus preparation for language-model training.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
"""
