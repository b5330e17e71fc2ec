"""Detectors trained with MLlib on texts in which annotators labeled the personal data.

Annotated texts have the columns (text_id, fold, text, spans). Only the ``train`` fold is used for training.
"""
