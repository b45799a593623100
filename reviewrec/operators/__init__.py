"""Transformations and models that take and return DataFrames.

Reviews    ratings, dictionaries, titles, audit, numbering
Text       sentiment, tfidf, pca, profiles
Models     als (with least_squares), biases, suspects, tucker
Solver     spectral, on a matrix partitioned into panels; used by pca and tucker
Search     neighbours, lookalikes (with components) and catalogue, built on points, cells and tiles
Ranking    ranking, metrics
"""
