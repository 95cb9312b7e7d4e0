"""Preparing text for language-model training: filters, duplicates, privacy, packing.

Each module holds one operation on a DataFrame of documents; queries.py
applies them to the stored tables of a dataset folder.
"""
