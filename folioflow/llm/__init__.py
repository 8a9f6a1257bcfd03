"""Preparing language-model training data: duplicates, quality, mixing, packing, search and token files.

Each module holds one operator as functions on DataFrames and one job that
applies it to a folder of tables.  Nothing else in the library needs this
package.
"""

from folioflow.session import pickle_by_value

pickle_by_value(__name__)
