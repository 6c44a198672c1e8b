"""Preparing text, chats and vectors for training language models.

Each module holds one operator and a function of ``(spark, folder)`` that
applies it to a whole table of the folder.  Nothing else in the library
imports this package.
"""
