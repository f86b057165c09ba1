"""Models trained on the register: risk scoring, forecasting, segmentation and record linkage."""
