"""Prediction and segmentation models. Training and scoring run as Spark jobs over full tables."""
