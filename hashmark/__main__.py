from hashmark.cli import main

main()
