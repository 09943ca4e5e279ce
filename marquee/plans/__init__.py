"""Batch jobs that compose operators into pipelines for films, stores, requests and models."""
