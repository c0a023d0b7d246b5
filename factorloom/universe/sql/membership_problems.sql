-- uses: validated_history
SELECT * FROM validated_history WHERE problem IS NOT NULL
