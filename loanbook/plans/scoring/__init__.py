"""Models trained on the loan portfolio: default, recovery, pricing, scorecard, segmentation and outlier detection."""
