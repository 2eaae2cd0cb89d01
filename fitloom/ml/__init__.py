"""Estimators and models, implemented as `pyspark.ml` stages.

Trees, forests, boosting and logistic regression use MLlib. The other stages add what MLlib lacks, or fit
many models in one scan where MLlib would scan once per model. Only model-sized aggregates leave the executors.
"""
