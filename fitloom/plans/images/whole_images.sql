SELECT * FROM digit_images WHERE len(pixels) = 784 AND len([x FOR x IN pixels IF isfinite(x)]) = 784
