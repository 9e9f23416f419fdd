"""Banking jobs: portfolio rules, customer statistics, segmentation and lending models."""
