"""Models trained on stored bars. Feature extraction, fitting and scoring all run on the cluster."""
