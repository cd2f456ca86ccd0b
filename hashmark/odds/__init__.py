"""Convert outcome probabilities to betting odds across whole tables of markets."""
