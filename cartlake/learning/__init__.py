"""Models trained on the shop's historical data: recommendations, cart conversion and customer segmentation."""
